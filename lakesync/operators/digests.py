"""Comparing two large tables by digests of their ranges, so that only rows of differing ranges move.

A range is a day of change and a share of the ids. Both tables are summed up by range where their rows
lie. Differences tend to sit in few days, such as those of a failed load, and only these are compared
row by row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.time import parse_stage_ts, ts_lit
from lakesync.operators.history import KEY, reconcile
from lakesync.session import staged, utc
from lakesync.sources.tables import read

SHARE_BITS = 6
NO_DAY = -1_000_000  # rows without a time


def range_of(key: Column, changed: Column) -> Column:
    """The range of a row: its UTC day and the leading bits of its id's hash, as one number."""
    day = F.coalesce(F.unix_date(F.to_date(changed)), F.lit(NO_DAY)).cast("long")
    return day * F.lit(1 << SHARE_BITS) + F.shiftrightunsigned(F.xxhash64(key), 64 - SHARE_BITS)


def range_digests(rows: DataFrame, key: Column, changed: Column) -> DataFrame:
    """Number of rows and two sums of hashes for each range; they add up, so they can be stored per load."""
    content = F.xxhash64(key, F.unix_micros(changed))
    return rows.select(range_of(key, changed).alias("range"), content.alias("h")).groupBy("range").agg(
        F.count("*").alias("rows"), F.sum(F.col("h").bitwiseAND(F.lit((1 << 31) - 1))).alias("low"),
        F.sum(F.shiftrightunsigned("h", 33)).alias("high"))


def differing_rows(source: DataFrame, stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables that lie in ranges with different digests.

    ``source`` has typed times and ``stage`` times as text. At most one number for each day and share
    of the ids is sent to every task.
    """
    at = {"source": F.col("LastModifiedDate"), "stage": parse_stage_ts(F.col("LastModifiedDate"))}
    ours, theirs = range_digests(source, F.col(KEY), at["source"]), range_digests(stage, F.col(KEY), at["stage"])
    # A range that both have alike comes up twice with the same figures.
    differing = staged(ours.unionByName(theirs).groupBy("range", "rows", "low", "high").count().where("count = 1").select(
        F.col("range").alias("differs")).distinct(), "differing")
    pick = lambda rows, changed: rows.join(F.broadcast(differing), range_of(F.col(KEY), changed) == F.col("differs"), "left_semi")
    return pick(source, at["source"]), pick(stage, at["stage"])


def compare_by_digest(source: DataFrame, stage: DataFrame) -> DataFrame:
    """Versions whose row counts differ between source and stage, as :func:`lakesync.operators.history.reconcile` finds them."""
    return reconcile(*differing_rows(source, stage))


def compare_by_digest_report(spark: SparkSession, root: str) -> DataFrame:
    """Account versions up to June 2025 that only source or stage has, or has more often."""
    utc(spark)
    until = ts_lit(datetime(2025, 6, 1, tzinfo=timezone.utc))
    source = read(spark, root, "account_src").where(F.col("LastModifiedDate").isNull() | (F.col("LastModifiedDate") <= until))
    return compare_by_digest(source, read(spark, root, "account_stage").where("batch_id <= 10"))
