"""Comparison by digests against a plain count of versions."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from row_bags import data_root
from lakesync.functions.time import stage_ts_text
from lakesync.operators.digests import compare_by_digest, compare_by_digest_report, differing_rows
from lakesync.operators.history import reconcile_source_to_stage_report


def test_only_rows_of_differing_ranges_are_compared(spark):
    """One day is loaded twice, one record is missing, and one has no time on one side."""
    r, start = random.Random(2), datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(f"r{r.randrange(500)}", start + timedelta(minutes=r.randrange(100 * 1440))) for _ in range(5000)]
    rows += [rows[0], ("n", None), ("n", None), (None, start)]
    day = [row for row in rows if row[1] and (row[1] - start).days == 40]
    other = [*rows[1:], *day, ("m", None)]
    source = spark.createDataFrame(rows, "Id string, LastModifiedDate timestamp")
    stage = spark.createDataFrame(other, source.schema).withColumn("LastModifiedDate", stage_ts_text(F.col("LastModifiedDate")))
    a, b = Counter(rows), Counter(other)
    micros = lambda t: t and int(t.timestamp()) * 10**6
    expected = {(i, micros(t), a[i, t], b[i, t]) for i, t in a | b if a[i, t] != b[i, t]}
    found = compare_by_digest(source, stage).withColumn("last_modified", F.unix_micros("last_modified")).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert [df.count() < len(rows) / 20 for df in differing_rows(source, stage)] == [True, True]
    same = spark.createDataFrame(rows[::-1], source.schema).withColumn("LastModifiedDate", stage_ts_text(F.col("LastModifiedDate")))
    assert [df.count() for df in differing_rows(source, same)] == [0, 0]


def test_the_report_finds_what_a_full_comparison_finds(spark):
    root = os.path.join(data_root(), "sf0.01")
    full = Counter(map(tuple, reconcile_source_to_stage_report(spark, root).collect()))
    assert full and Counter(map(tuple, compare_by_digest_report(spark, root).collect())) == full
