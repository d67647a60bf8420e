"""Test-data folders, and bags of normalized rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def normalize(v):
    """A comparable form of one value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return normalize(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    """Column names and the bag of normalized rows of a Spark result.

    Timestamps travel as text: Python's datetime cannot hold year-1 instants.
    """
    cols = df.columns
    df = df.select(*[
        F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields])
    return cols, Counter(tuple(normalize(r[i]) for i in range(len(cols))) for r in df.collect())


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], Counter]:
    """Column names and the bag of normalized rows of ``sql`` over the folder's tables in DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(normalize(x) for x in r) for r in rel.fetchall())


def assert_same_bag(actual: Counter, expected: Counter) -> None:
    missing = list((expected - actual).elements())[:5]
    extra = list((actual - expected).elements())[:5]
    assert actual == expected, f"missing {missing}; unexpected {extra}"
