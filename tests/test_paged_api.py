"""The sliced scan of the paginated query service, with made-up answers instead of a connection.

Every response here is made up for the test: record ids, names and continuation links.
"""

from __future__ import annotations

import json
import time
import urllib.parse
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lakesync.plans.api_scan import paged_scan_requests
from lakesync.plans.replication import install_control, replicate
from lakesync.sinks.lake import read_log
from lakesync.sources.paged_api import (
    query_url,
    scan_paged_api,
    slice_bounds,
    slice_query,
    walk_chain,
)

UTC = timezone.utc
LOWER, UPPER = datetime(2025, 6, 1, tzinfo=UTC), datetime(2025, 7, 1, tzinfo=UTC)
ENDPOINT = "https://crm.example.com"
COLUMNS = ["Id", "Name", "Score"]


def _records(n: int) -> list[dict]:
    out = []
    for i in range(n):
        ts = LOWER + timedelta(hours=7 * i + 1)
        rec = {"attributes": {"type": "Thing"}, "Id": f"t{i:04d}", "Name": None if i % 9 == 0 else f"name {i}",
               "Score": i * 1.5, "LastModifiedDate": ts.isoformat()}
        if i % 13 == 0:
            del rec["Score"]  # a field the service leaves out reads as NULL
        out.append(rec)
    return out


def _serve(records: list[dict], slices: int, page_size: int, fail_slice: int | None = None, full: bool = False):
    """A connection that answers, per slice, with a chain of pages holding that slice's records."""
    answers = {}
    bounds = slice_bounds(None, UPPER, slices, start=LOWER) if full else slice_bounds(LOWER, UPPER, slices)
    for i, (lo, hi) in enumerate(bounds):
        def inside(r):
            ts = r["LastModifiedDate"]
            if ts is None:
                return lo is None
            ts = datetime.fromisoformat(ts)
            return (lo is None or lo < ts) and ts <= hi
        mine = [r for r in records if inside(r)]
        url = query_url("", slice_query("Thing", COLUMNS, "LastModifiedDate", lo, hi))
        chunks = [mine[k:k + page_size] for k in range(0, len(mine), page_size)] or [[]]
        for n, chunk in enumerate(chunks):
            link = f"/services/data/v57.0/query/01gTEST{i}-{(n + 1) * page_size}" if n + 1 < len(chunks) else None
            body = {"totalSize": len(mine), "done": link is None, "records": chunk}
            if link:
                body["nextRecordsUrl"] = link
            if fail_slice == i and n == len(chunks) - 1:
                answers[url] = (503, json.dumps([{"errorCode": "SERVER_UNAVAILABLE"}]))
            else:
                answers[url] = (200, json.dumps(body))
            url = link
    return lambda _slice: lambda url: answers.get(url, (404, ""))


def test_slices_tile_the_window():
    bounds = slice_bounds(LOWER, UPPER, 7)
    assert bounds[0][0] == LOWER and bounds[-1][1] == UPPER
    assert all(a[1] == b[0] for a, b in zip(bounds, bounds[1:]))
    assert slice_bounds(None, UPPER, 7) == [(None, UPPER)]
    full = slice_bounds(None, UPPER, 3, start=LOWER)
    assert full[0][0] is None and full[1][0] == full[0][1] and full[-1][1] == UPPER and len(full) == 3


def test_query_parameter_is_encoded():
    url = query_url(ENDPOINT, slice_query("Thing", COLUMNS, "LastModifiedDate", LOWER, UPPER))
    assert " " not in url and "+00:00" not in url
    q = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query)["q"][0]
    assert q == ("SELECT Id, Name, Score FROM Thing WHERE LastModifiedDate > 2025-06-01T00:00:00.000Z "
                 "AND LastModifiedDate <= 2025-07-01T00:00:00.000Z")
    with pytest.raises(ValueError):
        slice_query("Thing; DELETE", COLUMNS, None, None, None)


@pytest.mark.parametrize("slices,page_size", [(1, 10), (4, 7), (8, 3)])
def test_scan_returns_every_record_once(spark, slices, page_size):
    records = _records(90)
    connect = _serve(records, slices, page_size)
    df = scan_paged_api(spark, ENDPOINT, "made-up-token", "Thing", COLUMNS, "LastModifiedDate",
                        LOWER, UPPER, slices=slices, connect=connect)
    expected = Counter((r["Id"], r["Name"], None if "Score" not in r else str(r["Score"])) for r in records)
    got = Counter((r["Id"], r["Name"], r["Score"]) for r in df.collect())
    assert got == expected


def test_full_load_slices_from_start_keep_old_and_undated_rows(spark):
    records = _records(60)
    records[3]["LastModifiedDate"] = None
    records[4]["LastModifiedDate"] = (LOWER - timedelta(days=300)).isoformat()
    connect = _serve(records, 5, 4, full=True)
    df = scan_paged_api(spark, ENDPOINT, "made-up-token", "Thing", COLUMNS, "LastModifiedDate",
                        None, UPPER, slices=5, connect=connect, start=LOWER)
    assert Counter(r["Id"] for r in df.collect()) == Counter(r["Id"] for r in records)


def test_a_failed_page_refuses_the_scan(spark):
    connect = _serve(_records(40), 4, 5, fail_slice=2)
    with pytest.raises(RuntimeError, match="unusable pages"):
        scan_paged_api(spark, ENDPOINT, "made-up-token", "Thing", COLUMNS, "LastModifiedDate",
                       LOWER, UPPER, slices=4, connect=connect)


def test_links_that_repeat_end_the_scan():
    pages = {"/1": (200, '{"nextRecordsUrl": "/2"}'), "/2": (200, '{"nextRecordsUrl": "/1"}')}
    with pytest.raises(RuntimeError, match="repeat"):
        list(walk_chain("/1", pages.get))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Lima"])
def test_a_run_stages_the_records_of_the_service(spark, tmp_path, monkeypatch, zone):
    """From the checkpoint on, in any time zone of the driver, and not past a failed object."""
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    records = _records(90)
    half = LOWER + timedelta(days=15)
    tables = spark.createDataFrame([(n, "s", n, True, "LastModifiedDate") for n in ("Thing", "Broken")],
                                   "src_tbl_nm string, trg_schema string, trg_tbl_nm string, isenabled boolean, incr_col string")
    columns = spark.createDataFrame([(n, c, c, "TEXT", i) for n in ("Thing", "Broken") for i, c in enumerate(COLUMNS)],
                                    "src_tbl_nm string, src_tbl_col string, trg_tbl_col string, trg_col_type string, ordinal int")
    log = spark.createDataFrame([(n, half.isoformat(), 4) for n in ("Thing", "Broken")], "trg_tbl_nm string, t string, batch_id long")
    install_control(str(tmp_path), tables, columns, log.select("trg_tbl_nm", F.to_timestamp("t").alias("last_fetch_ts"), "batch_id"))
    planned = {r["object_name"]: r for r in paged_scan_requests(
        tables, columns, read_log(spark, f"{tmp_path}/control/ing_tbl_checkpoint"), ENDPOINT, UPPER, slices=1).collect()}
    assert half.strftime("%Y-%m-%dT%H:%M:%S.000Z") in planned["Thing"]["query"]

    def source(plan):
        query = slice_query("Thing", COLUMNS, "LastModifiedDate", plan.checkpoint, UPPER)
        changed = [r for r in records if plan.checkpoint < datetime.fromisoformat(r["LastModifiedDate"]) <= UPPER]
        status = 200 if plan.src_tbl_nm == "Thing" else 503
        answers = {query_url("", query): (status, json.dumps({"records": changed}))}
        return scan_paged_api(spark, ENDPOINT, "made-up-token", "Thing", COLUMNS, "LastModifiedDate", plan.checkpoint,
                              UPPER, slices=1, connect=lambda _slice: answers.get)

    report = {r["src_tbl_nm"]: r for r in replicate(spark, str(tmp_path), {"Thing": source, "Broken": source}, UPPER).collect()}
    assert (report["Thing"]["status"], report["Thing"]["new_batch_id"]) == ("loaded", 5)
    assert (report["Broken"]["status"], report["Broken"]["new_batch_id"]) == ("failed", None)
    staged = Counter(r["Id"] for r in spark.read.parquet(f"{tmp_path}/s/Thing").collect())
    assert staged == Counter(r["Id"] for r in records if half < datetime.fromisoformat(r["LastModifiedDate"]) <= UPPER)
    monkeypatch.undo()
    time.tzset()
