"""The query service as a data source, against answers made up for the test."""

from __future__ import annotations

import json
import re
import urllib.parse
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from lakesync.sources.paged_api import patient_connection
from lakesync.sources.service import balanced_windows, field_text, read_chain, register_service

UTC = timezone.utc
DAY = datetime(2025, 6, 1, tzinfo=UTC)
# Nine of ten records changed within one hour; some have no time, some the same.
TIMES = [DAY + timedelta(hours=100, seconds=3.6 * i) for i in range(900)] + [DAY + timedelta(hours=7 * i) for i in range(90)] + [DAY] * 7 + [None] * 3
RECORDS = [{"Id": f"r{i}", "Score": 1.50, "LastModifiedDate": t and t.isoformat(timespec="milliseconds")} for i, t in enumerate(TIMES)]
OPTIONS = {"table": "Thing", "columns": "Id,Score", "upper": "2025-07-01T00:00:00Z"}


def answering(log: str | None = None, page_size: int = 50, broken: str | None = None):
    """A connection that answers queries from the records above and writes each request to a file."""
    def fetch(url: str) -> tuple[int, str]:
        query, _, page = urllib.parse.parse_qs(urllib.parse.urlsplit(url).query)["q"][0].partition(" PAGE ")
        if log:
            with open(log, "a") as f:
                f.write(query + "\n")
        low = re.search(r"> (\S+)", query)
        high = re.search(r"<= ([^\s)]+)", query)
        low, high = (m and datetime.fromisoformat(m[1]) for m in (low, high))
        mine = [r for r, t in zip(RECORDS, TIMES) if (t is None and low is None) or (t and (low is None or t > low) and t <= high)]
        if "COUNT()" in query:
            return 200, json.dumps({"totalSize": len(mine), "done": True})
        at = int(page or 0)
        if broken and any(r["Id"] == broken for r in mine[at : at + page_size]):
            return 200, '{"records": [{"Id": "r'
        body = {"records": mine[at : at + page_size]}
        if at + page_size < len(mine):
            body["nextRecordsUrl"] = "/query?" + urllib.parse.urlencode({"q": f"{query} PAGE {at + page_size}"})
        return 200, json.dumps(body)

    return lambda _slice: fetch


def test_a_time_filter_becomes_part_of_the_query(spark, tmp_path):
    log = str(tmp_path / "requests")
    register_service(spark, "things", answering(log))
    found = spark.read.format("things").options(**OPTIONS).load().where(
        "changed_at > timestamp '2025-06-10 00:00:00Z' AND changed_at <= timestamp '2025-06-20 12:00:00Z'").collect()
    low, high = datetime(2025, 6, 10, tzinfo=UTC), datetime(2025, 6, 20, 12, tzinfo=UTC)
    assert Counter(r["Id"] for r in found) == Counter(r["Id"] for r, t in zip(RECORDS, TIMES) if t and low < t <= high)
    asked = [re.findall(r"\d{4}-\S+Z", line) for line in open(log)]
    assert all("2025-06-10T00:00:00.000Z" <= t <= "2025-06-20T12:00:00.001Z" for line in asked for t in line)


def test_every_record_comes_once_in_slices_of_similar_size(spark):
    register_service(spark, "things", answering())
    table = spark.read.format("things").options(**OPTIONS, slices=16).load()
    parts = table.rdd.glom().map(lambda rows: [r["Id"] for r in rows]).collect()
    assert Counter(i for part in parts for i in part) == Counter(r["Id"] for r in RECORDS)
    assert max(map(len, parts)) <= 2 * len(RECORDS) / len(parts)
    assert table.where("Score = '1.5'").count() == len(RECORDS)


@pytest.mark.parametrize("times", [[], [5], [5] * 100, list(range(1000)), [1] * 50 + [10**9] * 50])
def test_windows_tile_the_span(times):
    at = [DAY + timedelta(milliseconds=t) for t in times]
    count = lambda lo, hi: sum((lo is None or lo < t) and t <= hi for t in at)
    upper = DAY + timedelta(days=30)
    for lower in (None, DAY):
        windows = balanced_windows(count, lower, upper, 8)
        assert windows[0][0] == lower and windows[-1][1] == upper
        assert all(a[1] == b[0] for a, b in zip(windows, windows[1:]))
        assert sum(count(*w) for w in windows) == count(lower, upper)


def test_a_page_cut_short_fails_the_read(spark):
    register_service(spark, "things", answering(broken="r450"))
    with pytest.raises(Exception, match="Unterminated string"):
        spark.read.format("things").options(**OPTIONS).load().count()


def test_a_stream_goes_on_where_it_stopped(spark, tmp_path):
    register_service(spark, "things", answering())

    def follow(upper: str, start: dict) -> None:
        stream = spark.readStream.format("things").options(**{**OPTIONS, "upper": upper}, **start).load()
        stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/progress").trigger(
            availableNow=True).start(f"{tmp_path}/staged").awaitTermination()

    for upper in ("2025-06-05T04:30:00Z", "2025-06-05T04:30:00Z", "2025-06-11T00:00:00Z", "2025-07-01T00:00:00Z"):
        follow(upper, {})
        staged = spark.read.parquet(f"{tmp_path}/staged").select("Id").collect()
        expected = [r["Id"] for r, t in zip(RECORDS, TIMES) if t is None or t <= datetime.fromisoformat(upper)]
        assert Counter(r["Id"] for r in staged) == Counter(expected)


def test_busy_answers_and_expired_tokens():
    """Each request is refused as busy first, and each made-up token expires after three answers."""
    tokens, uses, tried, waits = iter("abcdefgh"), Counter(), set(), []

    def send(url: str, token: str) -> tuple[int, str]:
        if uses[token] == 3:
            return 401, ""
        if url not in tried:
            tried.add(url)
            return 503, ""
        uses[token] += 1
        return 200, json.dumps({"records": [{"Id": url}], "nextRecordsUrl": str(int(url) + 1) if url != "9" else ""})

    fetch = patient_connection(send, lambda: next(tokens), wait=0)({})
    assert [r["Id"] for page in read_chain("0", fetch) for r in page] == [str(i) for i in range(10)]
    assert uses == {"a": 3, "b": 3, "c": 3, "d": 1}

    busy = lambda url, token: waits.append(url) or (429, "")
    assert patient_connection(busy, "t", wait=0)({})("/x") == (429, "") and len(waits) == 5
    refused = patient_connection(lambda url, token: (401, token), lambda: next(tokens), wait=0)({})
    assert refused("/x") == (401, "e")
    with pytest.raises(RuntimeError, match="status 401"):
        list(read_chain("/x", refused))


def test_fields_keep_the_form_they_were_sent_in():
    body = '{"records": [{"a": 1.50E3, "b": true, "c": null, "d": {"x": 1.10, "y": null, "z": ["é"]}, "e": ""}]}'
    (record,), = read_chain("/x", lambda url: (200, body))
    assert [field_text(v) for v in record.values()] == ["1.50E3", "true", None, '{"x":1.10,"y":null,"z":["é"]}', ""]
