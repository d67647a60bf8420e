"""Readers: project tables, landed API pages, JDBC tables and the paged query service."""
