"""The PostgreSQL script that creates the target tables of all enabled objects, from the column mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.functions.types import spark_type
from lakesync.operators.control import filter_enabled, find_unmapped, mapping_rows
from lakesync.operators.transforms import Mapping
from lakesync.session import utc, work_dir
from lakesync.sources.tables import read

# Types that PostgreSQL spells unlike Spark.
POSTGRES_TYPES = {"string": "text", "int": "integer", "double": "double precision", "float": "real",
                  "timestamp": "timestamp with time zone"}


def quoted(name: str) -> str:
    """A name that keeps its case and may hold any character."""
    return '"' + name.replace('"', '""') + '"'


def create_table(schema: str, table: str, mapping: Mapping) -> str:
    """The statement for one target table: the mapped columns, then when and by which batch a row was loaded."""
    columns = [(trg, spark_type(declared)) for _, trg, declared in mapping]
    columns = [(name, POSTGRES_TYPES.get(kind, kind.replace("decimal", "numeric"))) for name, kind in columns]
    listed = ", ".join(f"{quoted(name)} {kind}" for name, kind in [*columns, ("LOAD_TS", "timestamp"), ("batch_id", "bigint")])
    return f"CREATE TABLE {quoted(schema)}.{quoted(table)} ({listed})"


def table_statements(tables: DataFrame, columns: DataFrame) -> tuple[list[tuple[str, str]], str]:
    """Each enabled object with its statement, and the whole script, which creates missing schemas first."""
    if missing := sorted(r["src_tbl_nm"] for r in find_unmapped(tables, columns).collect()):
        raise ValueError(f"enabled objects without a column mapping: {missing}")
    enabled = filter_enabled(tables).orderBy("src_tbl_nm").collect()
    statements = [(r["src_tbl_nm"], create_table(r["trg_schema"], r["trg_tbl_nm"], mapping_rows(columns, r["src_tbl_nm"]))) for r in enabled]
    schemas = [f"CREATE SCHEMA IF NOT EXISTS {quoted(name)}" for name in sorted({r["trg_schema"] for r in enabled})]
    return statements, "".join(f"{line};\n" for line in [*schemas, *(s for _, s in statements)])


def create_postgres_tables_report(spark: SparkSession, root: str) -> DataFrame:
    """Statements for the enabled objects; the script is written as a text file."""
    utc(spark)
    statements, script = table_statements(read(spark, root, "ing_tbl_list"), read(spark, root, "ing_tbl_columns"))
    lines = [(line,) for line in script.splitlines()]
    spark.createDataFrame(lines, "line string").coalesce(1).write.text(f"{work_dir(spark, 'postgres')}/create_tables.sql")
    return spark.createDataFrame(statements, "src_tbl_nm string, statement string")
