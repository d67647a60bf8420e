"""Jobs keep their promises after interruptions and on odd values."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakesync.functions.types import text_to_type
from lakesync.operators.control import collect_columns, find_unmapped, mapping_null_targets, route_target
from lakesync.operators.history import merge_batch_into_current
from lakesync.operators.relations import orphan_contacts
from lakesync.operators.transforms import align_to_target, cast_declared, cast_failures, nested_to_json, project_columns
from lakesync.plans.replication import committed, install_control, replicate, reset_stage
from lakesync.sinks import lake

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
REGISTRY = "src_tbl_nm string, trg_schema string, trg_tbl_nm string, isenabled boolean, incr_col string"
COLUMNS = "src_tbl_nm string, src_tbl_col string, trg_tbl_nm string, trg_tbl_col string, trg_col_type string, ordinal int"


def test_half_written_version_is_passed_over(spark, tmp_path):
    root = str(tmp_path / "table")
    lake.publish_version(spark.range(3), root)
    os.makedirs(f"{root}/version=00000002")  # an interrupted write: no _SUCCESS
    assert lake.read_current(spark, root).count() == 3
    lake.publish_version(lake.read_current(spark, root).union(spark.range(2)), root)
    assert lake.read_current(spark, root).count() == 5


def test_batches_can_be_merged_one_after_another(spark):
    batch = lambda rows: spark.createDataFrame(rows, "Id string, last_modified timestamp, IsDeleted boolean")
    current = batch([("a", T0, False), ("b", T0, False), ("c", T0, True)]).withColumn("IsDeleted", F.col("IsDeleted").cast("string"))
    once = merge_batch_into_current(current, batch([("b", T0, True), ("d", T0, False)]))
    twice = merge_batch_into_current(once, batch([("a", T0, False), ("d", T0, True)]))
    assert {(r["Id"], r["origin"]) for r in once.collect()} == {("a", "stage"), ("d", "batch")}
    assert {(r["Id"], r["origin"]) for r in twice.collect()} == {("a", "batch")}


# Made-up bodies of the query service: which ones are a JSON object, and their number of records.
BODIES = [
    ('{"totalSize": 1, "done": true, "records": [{"Id": "1"}]}', 1),
    ('{"totalSize": "many", "records": [{"Id": "1"}, {"Id": null}]}', 2),
    ('  {"records": null} ', 0),
    ("{}", 0),
    ('{"records": []} trailing', None),
    ('{"a": 1}{"b": 2}', None),
    ('{"a": 1}, {"b": 2}', None),
    ("{'records': []}", None),
    ('{"records": [', None),
    ("[1]", None),
    ('"text"', None),
    ("", None),
    (None, None),
]


def test_names_must_be_safe_to_their_last_character(spark):
    rows = [("a", "crm", "t_1", True, None), ("b", "crm\n", "t", True, None), ("c", "crm", "t/..", True, None), ("d", "é", "t", True, None)]
    valid = {r["src_tbl_nm"]: r["valid"] for r in route_target(spark.createDataFrame(rows, REGISTRY)).collect()}
    assert valid == {"a": True, "b": False, "c": False, "d": False}
    with pytest.raises(ValueError):
        lake.safe_name("crm\n")


def test_declared_types_and_their_failures(spark):
    stage = spark.createDataFrame([("\t5\n", " TRUE "), ("5.5", "yes"), ("", None), (None, "false")], "n string, flag string")
    mapping = [("n", "number", "INT"), ("flag", "is_set", "BOOLEAN")]
    typed, names = cast_declared(stage, mapping)
    assert [tuple(r) for r in typed.select(*names).collect()] == [(5, True), (None, None), (None, None), (None, False)]
    assert {r["column_name"]: r["failed"] for r in cast_failures(stage, mapping).collect()} == {"number": 1, "is_set": 1}
    assert spark.range(1).select(text_to_type(F.lit(" 1.504213E8\r"), "decimal(18,2)")).first()[0] == 150421300


def test_reset_table_keeps_its_schema_for_any_reader(spark, tmp_path):
    root = str(tmp_path)
    tables = spark.createDataFrame([("thing", "s", "t", True, "At")], REGISTRY)
    columns = spark.createDataFrame([("thing", "Id", None, "id", "TEXT", 1), ("thing", "N", None, "n", "INT", 2)], COLUMNS)
    log = spark.createDataFrame([("thing", T0, 3)], "trg_tbl_nm string, last_fetch_ts timestamp, batch_id long")
    install_control(root, tables, columns, log)
    report = reset_stage(spark, root, "thing").first()
    assert (report["rows_after"], report["columns_after"], report["next_mode"]) == (0, 4, "full")
    empty = spark.read.parquet(f"{root}/s/t")
    assert dict(empty.dtypes)["n"] == "int" and empty.count() == 0
    source = spark.createDataFrame([("1", 7, T0)], "Id string, N int, At timestamp")
    assert replicate(spark, root, {"thing": source}, T0).first()["rows_loaded"] == 1
    assert [(r["id"], r["n"]) for r in spark.read.parquet(f"{root}/s/t").collect()] == [("1", 7)]


def test_a_run_refuses_unmapped_objects_and_survives_failing_ones(spark, tmp_path):
    root = str(tmp_path)
    tables = spark.createDataFrame([(n, "s", n, True, None) for n in ("bad", "good")], REGISTRY)
    columns = spark.createDataFrame([("good", "Id", None, "Id", "TEXT", 1)], COLUMNS)
    log = spark.createDataFrame([], "trg_tbl_nm string, last_fetch_ts timestamp, batch_id long")
    source = spark.createDataFrame([("1",)], "Id string")
    install_control(root, tables, columns, log)
    assert [r["src_tbl_nm"] for r in find_unmapped(tables, columns).collect()] == ["bad"]
    with pytest.raises(ValueError, match="bad"):
        replicate(spark, root, {"good": source}, T0)
    assert not os.path.exists(f"{root}/s")
    install_control(root, tables, columns.union(spark.createDataFrame([("bad", "Id", None, "Id", "TEXT", 1)], COLUMNS)), log)
    failing = source.select(F.raise_error(F.lit("made-up failure")).cast("string").alias("Id"))
    report = {r["src_tbl_nm"]: r["status"] for r in replicate(spark, root, {"good": source, "bad": failing}, T0).collect()}
    assert report == {"good": "loaded", "bad": "failed"}


def test_readers_see_committed_batches_only(spark):
    stage = spark.createDataFrame([(1,), (2,), (3,)], "batch_id long")
    log = spark.createDataFrame([("t", 2), ("other", 9)], "trg_tbl_nm string, batch_id long")
    assert {r["batch_id"] for r in committed(stage, log, "t").collect()} == {1, 2}


def test_contacts_of_a_hot_account(spark):
    contact = "Id string, AccountId string, IsDeleted boolean, SystemModstamp timestamp"
    contacts = [(f"c{i}", "hot" if i % 2 else [None, "gone", "unknown", "fine"][i // 2 % 4], i == 3, T0) for i in range(80)]
    accounts = [("hot", "h", False, T0), ("gone", "g", True, T0), ("fine", "f", False, T0)]
    found = orphan_contacts(spark.createDataFrame(contacts, contact),
                            spark.createDataFrame(accounts, "Id string, Name string, IsDeleted boolean, SystemModstamp timestamp"))
    reasons = {None: "no_account", "gone": "deleted_account", "unknown": "unknown_account"}
    assert {tuple(r) for r in found.collect()} == {(i, a, reasons[a]) for i, a, _, _ in contacts if a in reasons}


def test_mapping_gives_names_and_order(spark):
    columns = spark.createDataFrame(
        [("o", "B", None, "b2", "TEXT", 2), ("o", "A", None, None, "TEXT", None), ("o", "C", None, "c", "TEXT", 1)], COLUMNS)
    tables = spark.createDataFrame([("o", "s", "t", None, None)], REGISTRY)
    assert [tuple(r) for r in mapping_null_targets(columns, tables).collect()] == [("o", "A", None, None)]
    row = collect_columns(columns).first().asDict()
    lists = [v for v in row.values() if isinstance(v, list)]
    assert ["C", "B", "A"] in lists and ["c", "b2", None] in lists
    source = spark.createDataFrame([(1, 2, 3, 4)], "A int, B int, C int, D int")
    mapping = [("C", "c", "TEXT"), ("B", "b2", "TEXT"), ("missing", "m", "TEXT")]
    assert align_to_target(source, mapping).columns[:2] == ["c", "b2"]
    assert project_columns(source, mapping).columns[:2] == ["C", "B"]
    address = spark.sql("SELECT named_struct('street', 'x', 'city', CAST(NULL AS string)) a UNION ALL SELECT NULL")
    assert [r[0] for r in address.select(nested_to_json(F.col("a"))).collect()] == ['{"street":"x","city":null}', None]
