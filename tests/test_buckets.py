"""Updates of a bucketed table against a dictionary of the newest versions."""

from __future__ import annotations

import os
import random
from collections import Counter

from row_bags import data_root
from lakesync.plans.upkeep import maintain_current_contacts_report
from lakesync.session import shared_dir
from lakesync.sinks.buckets import live_records, upsert_newest
from lakesync.sources.tables import read

SCHEMA = "id string, version int, gone boolean, name string, place struct<city: string>, bucket_name string"


def _files(table: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{table}/data") for f in names}


def test_updates_keep_the_newest_versions(spark, tmp_path):
    """Versions come in any order, with repeats; records and deletions are made up."""
    r, table, newest = random.Random(4), str(tmp_path / "t"), {}
    schema = spark.createDataFrame([], SCHEMA).schema
    for run in range(4):
        rows = []
        for _ in range(150):
            i, version = r.randrange(60), r.randrange(12)
            rows.append((f"r{i}", version, [False, None, True][(i + version) % 3], f"{i}.{version}", None if i % 2 else (str(i),), "b"))
        rows += [(None, 3, False, "no key", None, "b"), ("r1", None, False, "no version", None, "b"), rows[0]]
        before = {i: v for i, v in newest.items() if not v[2]}
        for row in rows:
            if row[0] and row[1] is not None and (row[0] not in newest or newest[row[0]][1] < row[1]):
                newest[row[0]] = row
        after = {i: v for i, v in newest.items() if not v[2]}
        found = upsert_newest(spark.createDataFrame(rows, SCHEMA), table, "id", "version", "gone", buckets=7)
        assert found.inserted == len(after.keys() - before.keys()) and found.deleted == len(before.keys() - after.keys())
        assert found.updated == sum(before[i][1] != after[i][1] for i in before.keys() & after.keys())
        live = live_records(spark, table, schema, "gone").collect()
        assert Counter(map(tuple, live)) == Counter(after.values())
        written = _files(table)
        again = upsert_newest(spark.createDataFrame(rows, SCHEMA), table, "id", "version", "gone")
        assert (again.inserted, again.updated, again.deleted) == (0, 0, 0) and _files(table) == written


def test_only_changed_buckets_are_written(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = [(f"r{i}", 1, False, "n", None, "b") for i in range(200)]
    upsert_newest(spark.createDataFrame(rows, SCHEMA), table, "id", "version", "gone", buckets=16)
    before = _files(table)
    upsert_newest(spark.createDataFrame([("r7", 2, False, "m", None, "b"), ("r8", 0, True, "old", None, "b")], SCHEMA), table, "id", "version", "gone")
    after = _files(table)
    assert before.items() <= after.items()
    assert len({os.path.dirname(f) for f in after.keys() - before.keys() if "bucket=" in f}) == 1
    assert live_records(spark, table, spark.createDataFrame([], SCHEMA).schema, "gone").count() == 200


def test_an_update_writes_its_rows_once_beside_the_table(spark, tmp_path):
    """Random texts don't compress, so the size of the files tells how often whole rows were written."""
    r, table = random.Random(5), str(tmp_path / "t")
    beside = lambda: {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(
        f"{shared_dir(spark).replace('file:', '', 1)}/lakesync-work") for f in names if f.startswith("part-")}
    for version in (1, 2):
        rows = [(f"r{i}", version, False, r.randbytes(20_000).hex(), None, "b") for i in range(50)]
        before = beside()
        upsert_newest(spark.createDataFrame(rows, SCHEMA), table, "id", "version", "gone", buckets=4)
        assert sum(size for f, size in beside().items() if f not in before) < 1.5 * 50 * 40_000


def test_monthly_runs_over_the_contacts(spark):
    """The last table equals what all versions up to the last run give at once."""
    root = os.path.join(data_root(), "sf0.001")
    report = maintain_current_contacts_report(spark, root).orderBy("run_no").collect()
    contacts = read(spark, root, "contact_src").where("LastModifiedDate IS NULL OR LastModifiedDate <= '2025-07-01 00:00:00Z'")
    newest = {}
    for r in contacts.select("Id", "SystemModstamp", "IsDeleted").collect():
        newest[r["Id"]] = max(newest.get(r["Id"], r[1:]), r[1:])
    assert report[-1]["rows_after"] == sum(not gone for _, gone in newest.values())
    assert [r["run_no"] for r in report] == [1, 2, 3, 4, 5, 6]
