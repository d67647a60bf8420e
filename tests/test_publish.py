"""Publishing typed records, and the values of reports on configuration, columns and text forms.

Rows are made up, with times and numbers that can't be read.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from lakesync.operators.checks import profile_columns
from lakesync.operators.control import join_load_config
from lakesync.operators.transforms import scalars_to_text

MAPPING = [("Id", "Id", None), ("Name", "account_name", "TEXT"), ("Revenue", "Revenue", "DECIMAL(18,2)"), ("Staff", "Staff", "INT"),
           ("IsDeleted", "isdeleted", "BOOLEAN"), ("Missing", "missing", "INT")]


def test_load_configuration_of_enabled_objects(spark):
    tables = spark.createDataFrame([("a", "s", "t", True, "m"), ("b", "s", "u", True, None), ("c", "s", "v", None, "m")],
                                   "src_tbl_nm string, trg_schema string, trg_tbl_nm string, isenabled boolean, incr_col string")
    columns = spark.createDataFrame([("a", "y", None), ("a", "x", 2), ("a", "z", 1), ("a", "B", None), ("c", "x", 1)], "src_tbl_nm string, src_tbl_col string, ordinal int").withColumn("trg_tbl_col", F.col("src_tbl_col"))
    log = spark.createDataFrame([("a", 5, 1), ("a", 3, 2), ("A", 9, 9)], "trg_tbl_nm string, t long, batch_id long").select("trg_tbl_nm", F.timestamp_seconds("t").alias("last_fetch_ts"), "batch_id")
    found = join_load_config(tables, columns, log).withColumn("checkpoint", F.unix_seconds("checkpoint")).collect()
    assert {tuple(map(str, r)) for r in found} == {("a", "s", "t", "m", "['z', 'x', 'B', 'y']", "3"), ("b", "s", "u", "None", "[]", "None")}


def test_column_profiles_and_text_of_scalars(spark):
    df = spark.createDataFrame([("é日", 1.5e10, True, 3), ("", None, None, None), (None, 0.1, False, -7)], "s string, d double, b boolean, i int")
    assert [tuple(r) for r in profile_columns(df).orderBy("position").collect()] == [
        (1, "s", "string", 2, 1, 1), (2, "d", "double", None, 1, 0), (3, "b", "boolean", None, 1, 0), (4, "i", "int", None, 1, 0)]
    texts = df.select(*(c.alias(str(i)) for i, c in enumerate(scalars_to_text(df, df.columns)))).collect()
    assert {tuple(r) for r in texts} == {("é日", "1.5E10", "true", "3"), ("", None, None, None), (None, "0.1", "false", "-7")}
