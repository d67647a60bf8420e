"""Merging, undoing and completing the batches of a stage, on made-up rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from glob import glob
from shutil import copytree

from pyspark.sql import functions as F

from lakesync.plans.batches import catch_up, compact_batches, load_next_batch, read_batches, undo_batches
from lakesync.sinks import lake

MAPPING = [("Id", "key", "TEXT"), ("SystemModstamp", "SystemModstamp", "TEXT"), ("changed", "changed", "TIMESTAMP")]
STAGE = "key string, SystemModstamp string, changed timestamp, LOAD_TS timestamp_ntz, batch_id bigint"


def day(number):
    return datetime(2025, 1, number, tzinfo=timezone.utc)


def write_batch(spark, path, batch_id, *keys):
    lake.write_batch(spark.createDataFrame([(k, None, None, None, batch_id) for k in keys], STAGE).coalesce(1), path)


def log_of(spark, *rows):
    return spark.createDataFrame(rows, lake.CHECKPOINT_SCHEMA)


def found(rows):
    return Counter((r["batch_id"], r["key"]) for r in rows.collect())


def test_merged_batches_read_as_before_and_later_ones_join_them(spark, tmp_path):
    path = str(tmp_path / "stage")
    for number in range(1, 7):
        write_batch(spark, path, number, f"k{number}", "twice", "twice", "", None)
    log = log_of(spark, *[("t", day(n), n) for n in (1, 2, 4, 5)], ("T", day(3), 3))
    before = read_batches(spark, path, log, "t")
    expected = found(before)
    assert {batch for batch, _ in expected} == {1, 2, 4, 5} and expected[(1, "twice")] == 2
    assert compact_batches(spark, path, log, "t") == 4
    after = read_batches(spark, path, log, "t")
    assert found(after) == expected and after.columns == before.columns
    assert len(glob(f"{path}/_merged/*/*.parquet")) < 4
    assert compact_batches(spark, path, log, "t") == 0
    # The failed batch 6 is written again, then one more; only these two are merged next.
    write_batch(spark, path, 6, "new")
    write_batch(spark, path, 7, "newer")
    log = log.union(log_of(spark, ("t", day(6), 6), ("t", day(7), 7)))
    expected += Counter({(6, "new"): 1, (7, "newer"): 1})
    assert found(read_batches(spark, path, log, "t")) == expected
    assert compact_batches(spark, path, log, "t") == 2
    assert found(read_batches(spark, path, log, "t")) == expected
    # Merged files are enough without the folders of their batches.
    alone = tmp_path / "alone"
    copytree(f"{path}/_merged", alone / "_merged")
    assert found(read_batches(spark, str(alone), log, "t")) == expected


def test_interrupted_merge_is_not_read(spark, tmp_path):
    path = str(tmp_path / "stage")
    for number in (1, 2):
        write_batch(spark, path, number, "a")
    log = log_of(spark, ("t", day(1), 1), ("t", day(2), 2))
    spark.read.parquet(path).write.parquet(lake.version_path(f"{path}/_merged", 1))
    (tmp_path / "stage/_merged/version=00000001/_SUCCESS").unlink()
    assert found(read_batches(spark, path, log, "t")) == {(1, "a"): 1, (2, "a"): 1}
    assert compact_batches(spark, path, log, "t") == 2
    assert found(read_batches(spark, path, log, "t")) == {(1, "a"): 1, (2, "a"): 1}


def test_undone_batches_are_loaded_again(spark, tmp_path):
    path, tables = str(tmp_path / "stage"), (str(tmp_path / "table"), str(tmp_path / "log"))
    for number in (1, 2, 3, 4):
        write_batch(spark, path, number, f"old{number}")
    log = log_of(spark, ("t", day(1), 1), ("t", day(2), 2), ("t", day(9), 3), ("other", day(9), 3), ("t", None, None))
    source = spark.createDataFrame([("a", day(1), day(2)), ("b", day(1), day(3)), ("b", day(1), day(3)), ("c", day(1), day(8))],
                                   "Id string, SystemModstamp timestamp, changed timestamp")
    stage = spark.read.parquet(path)
    # An undo that stopped after the log, a full one, and one more after the new load.
    lake.publish_version(log.where("batch_id <= 2"), tables[1])
    for _ in range(2):
        undo_batches(stage, log, "t", 2, *tables)
        stage_path, log_path = (lake.complete_versions(spark, table)[-1] for table in tables)
        done = load_next_batch(source, MAPPING, "changed", "t", day(5), stage_path, log_path)
        assert (done.rows_written, done.batch_id) == (2, 3)
        stage, log = spark.read.parquet(stage_path), lake.read_log(spark, log_path)
        assert found(stage) == {(1, "old1"): 1, (2, "old2"): 1, (3, "b"): 2}
        rows = Counter((r[0], r[1], r[2]) for r in log.select("trg_tbl_nm", "batch_id", F.dayofmonth("last_fetch_ts")).collect())
        assert rows == Counter([("t", 1, 1), ("t", 2, 2), ("t", 3, 5), ("other", 3, 9), ("t", None, None)])


def test_rows_that_became_visible_late_are_loaded_once(spark, tmp_path):
    paths = str(tmp_path / "stage"), str(tmp_path / "log")
    schema = "Id string, SystemModstamp timestamp, changed timestamp, gap string"
    early = [("a", day(1), day(1), "x"), ("b", day(1), None, "x"), ("b", day(1), None, "x")]
    late = [("a", day(4), day(2), "y"), ("b", day(1), None, "x"), ("c", day(5), None, "y"), ("c", day(5), None, "y"), ("d", day(5), day(3), "y")]
    future = [("e", day(5), day(6), "z")]
    for run, rows in ((2, early), (4, [("f", day(3), day(3), "x")])):
        load_next_batch(spark.createDataFrame(rows, schema), MAPPING, "changed", "t", day(run), *paths)
    source = spark.createDataFrame([*early, *late, *future, ("f", day(3), day(3), "x")], schema)
    missed = catch_up(source, MAPPING, "changed", "t", day(7), *paths)
    assert missed.columns == [*source.columns, "missed_by"]
    assert Counter((r["Id"], r["missed_by"]) for r in missed.collect()) == {("a", 1): 1, ("b", 1): 1, ("c", 1): 2, ("d", 2): 1}
    assert catch_up(source, MAPPING, "changed", "t", day(7), *paths).isEmpty()
    log = lake.read_log(spark, paths[1])
    assert Counter(r[0] for r in log.select(F.dayofmonth("last_fetch_ts")).collect()) == {2: 1, 4: 2}
    staged = found(read_batches(spark, paths[0], log, "t"))
    assert sum(staged.values()) == source.count() - len(future)
    # The next run starts at the old checkpoint and adds the one row left.
    assert load_next_batch(source, MAPPING, "changed", "t", day(7), *paths).rows_written == 1


def test_catching_up_before_the_first_run_loads_nothing(spark, tmp_path):
    source = spark.createDataFrame([("a", day(1), day(1))], "Id string, SystemModstamp timestamp, changed timestamp")
    assert catch_up(source, MAPPING, "changed", "t", day(7), str(tmp_path / "stage"), str(tmp_path / "log")).isEmpty()
