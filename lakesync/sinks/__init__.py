"""Sinks: lake folders of Parquet files and relational tables over JDBC."""
