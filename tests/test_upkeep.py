"""Change feeds, history rewrites, runs inside a database and the table of current records."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from lakesync.operators.history import as_of, change_feed
from lakesync.plans.upkeep import backfill_columns, purge_deleted
from lakesync.sinks import lake
from lakesync.sources.tables import read
from row_bags import data_root

UTC = timezone.utc
START, END = datetime(2025, 4, 1, tzinfo=UTC), datetime(2025, 6, 1, tzinfo=UTC)


def test_feed_turns_one_snapshot_into_the_next(spark):
    src = read(spark, os.path.join(data_root(), "sf0.01"), "account_src")
    before, after = ({r["Id"]: r for r in as_of(src, at, src.columns).collect()} for at in (START, END))
    feed = {r["Id"]: r for r in change_feed(src, START, END).collect()}
    expected = {}
    for key in before.keys() | after.keys():
        if key not in before or key not in after:
            expected[key] = ("insert" if key in after else "delete", None)
        elif fields := sorted(c for c in src.columns if c != "SystemModstamp" and before[key][c] != after[key][c]):
            expected[key] = ("update", fields)
    assert {key: (r["op"], r["changed_fields"]) for key, r in feed.items()} == expected
    assert {op for op, _ in expected.values()} == {"insert", "update", "delete"}
    for key, row in feed.items():
        if row["op"] != "delete":
            assert all(row[c] == after[key][c] for c in src.columns)


def test_backfill_refuses_a_broken_scan(spark):
    stage = spark.createDataFrame([("a", 1)], "Id string, batch_id bigint")
    mapping = [("Id", "Id", "TEXT"), ("Tier", "tier", "INT")]
    body = '{"records":[{"Id":"a","SystemModstamp":"2025-01-01T00:00:00.000+0000","Tier":7}]}'
    good = spark.createDataFrame([(200, body)], "status int, body string")
    assert [tuple(r) for r in backfill_columns(stage, good, mapping).collect()] == [("a", 1, 7)]
    for broken in ((500, body), (200, body[:-1])):
        with pytest.raises(ValueError):
            backfill_columns(stage, good.union(spark.createDataFrame([broken], good.schema)), mapping)


def test_second_purge_removes_nothing(spark, tmp_path):
    folder, table = os.path.join(data_root(), "sf0.001"), str(tmp_path / "account")
    stage, source = read(spark, folder, "account_stage"), read(spark, folder, "account_src")
    first = purge_deleted(stage, source, table).collect()
    assert sum(r["rows_removed"] for r in first) > 0
    cleaned = lake.read_current(spark, table)
    assert cleaned.columns == stage.columns
    assert cleaned.count() == sum(r["rows_after"] for r in first)
    assert cleaned.exceptAll(stage).isEmpty()
    second = purge_deleted(cleaned, source, table).collect()
    assert sum(r["rows_removed"] for r in second) == 0
