"""Ranges of similar row count over skewed, tied and missing times."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from lakesync.sources.ranges import balanced_ranges, merge_ranges

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
R = random.Random(3)
TIMES = {
    "one busy hour": [R.randrange(3_600_000_000) for _ in range(4500)] + [R.randrange(10**13) for _ in range(500)],
    "busy instants": [5] * 700 + [6] * 900 + [7] * 3 + [R.randrange(10**9) for _ in range(2000)] + [None] * 50,
    "one instant": [9] * 100,
    "few rows": [1, 2, 3],
    "no time": [None] * 5,
    "no rows": [],
}


@pytest.mark.parametrize("name", TIMES)
def test_ranges_hold_similar_numbers_of_rows(spark, name):
    times = TIMES[name]
    df = spark.createDataFrame([(t,) for t in times], "us long").select(
        F.timestamp_micros(F.col("us") + int(T0.timestamp()) * 10**6).alias("changed"))
    ranges = balanced_ranges(df, "changed", 16).orderBy("range_no").select(
        "range_no", F.unix_micros("lower_ts") - int(T0.timestamp()) * 10**6, F.unix_micros("upper_ts") - int(T0.timestamp()) * 10**6, "rows").collect()
    (zero, low, high, missing), *others = map(tuple, ranges)
    assert (zero, low, high, missing) == (0, None, None, times.count(None))
    known = [t for t in times if t is not None]
    assert len(others) <= 16 and [r[0] for r in others] == list(range(1, len(others) + 1))
    assert sum(r[3] for r in others) == len(known)
    if others:
        assert others[0][1] is None and others[-1][2] is None
        assert all(a[2] == b[1] for a, b in zip(others, others[1:]))
    for _, low, high, rows in others:
        inside = [t for t in known if (low is None or t > low) and (high is None or t <= high)]
        assert len(inside) == rows > 0
        assert rows <= 2 * len(known) / 16 or len(set(inside)) == 1


def test_merged_ranges_never_exceed_the_wanted_number():
    for _ in range(2000):
        rows = [R.choice([0, 1, 5, 40]) for _ in range(R.randint(1, 60))]
        if sum(rows):
            ends = merge_ranges(rows, 8)
            assert len(ends) <= 8 and ends[-1] == len(rows) - 1 and ends == sorted(set(ends))
