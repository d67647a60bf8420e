"""Queries without reference SQL, checked against brute-force Python on small rows built here,
odd rows included (NULLs, repeats, cycles, missing targets)."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lakesync.operators.checks import distinct_ids_per_day, value_length_quantiles
from lakesync.operators.history import dedupe_stage_history, double_loaded_rows, field_change_counts
from lakesync.operators.relations import duplicate_contact_emails

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def walk(links: dict, start: str, measures: dict | None = None):
    """Follow links from ``start`` one at a time: (end, steps, end_missing, cyclic, measure sum)."""
    cur, steps, total = start, 0, 0
    while True:
        total += (measures or {}).get(cur, 0)
        nxt = links[cur]
        if not nxt:
            return cur, steps, False, False, total
        cur, steps = nxt, steps + 1
        if cur not in links:
            return cur, steps, True, False, total
        if steps > len(links):
            return None, None, False, True, None


def _accounts(spark, rows):
    return spark.createDataFrame(rows, "Id string, ParentId string, SystemModstamp timestamp")


def test_field_change_counts_matches_pairwise_scan(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        for v in range(rng.randint(1, 5)):
            row = (f"id{i}", T0 + timedelta(hours=v), rng.choice([None, "x", "X", "x "]), rng.choice([None, 1, 2]))
            rows.append(row)
            if rng.random() < 0.2:
                rows.append(row)  # a repeated row counts once
    df = spark.createDataFrame(rows, "Id string, SystemModstamp timestamp, A string, B int")
    versions = defaultdict(dict)
    for r in rows:
        versions[r[0]][r[1]] = r
    transitions, changes, ids = 0, Counter(), defaultdict(set)
    for rid, by_ts in versions.items():
        ordered = [by_ts[t] for t in sorted(by_ts)]
        for prev, cur in zip(ordered, ordered[1:]):
            transitions += 1
            for name, pos in (("A", 2), ("B", 3)):
                if prev[pos] != cur[pos]:
                    changes[name] += 1
                    ids[name].add(rid)
    got = {r["column_name"]: (r["transitions"], r["changes"], r["ids_changed"])
           for r in field_change_counts(df).collect()}
    assert got == {n: (transitions, changes[n], len(ids[n])) for n in ("A", "B")}


def _stage(spark, rows):
    return spark.createDataFrame(
        rows, "Id string, LastModifiedDate string, Name string, LOAD_TS timestamp, batch_id bigint")


def test_dedupe_and_double_loads_match_brute_force(spark):
    rows = [("a", "t1", "x", T0, 1), ("a", "t1", "x", T0 + timedelta(days=1), 2), ("a", "t2", "y", T0, 2),
            ("b", "t1", None, T0, 1), ("b", "t1", None, T0, 1), ("b", "t1", None, T0 + timedelta(days=2), 3),
            ("c", None, "z", T0, 3)]
    stage = _stage(spark, rows)
    first = {}
    for r in sorted(rows, key=lambda r: (r[4], r[3])):
        first.setdefault(r[:3], (r[4], r[3]))
    got = {(r["Id"], r["LastModifiedDate"], r["Name"]): (r["batch_id"], r["LOAD_TS"])
           for r in dedupe_stage_history(stage).collect()}
    assert set(got) == set(first)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in first.items()}
    loads = defaultdict(list)
    for r in rows:
        loads[r[:3]].append(r[4])
    expected = {(k[0], k[1], min(b), max(b), len(b)) for k, b in loads.items() if min(b) != max(b)}
    got_double = {tuple(r) for r in double_loaded_rows(stage).collect()}
    assert got_double == expected


def test_value_length_quantiles_within_rank_error(spark):
    rng = random.Random(11)
    values = [None if rng.random() < 0.1 else "v" * rng.randint(0, 300) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    row = value_length_quantiles(df, ["s"]).collect()[0]
    lengths = sorted(len(v) for v in values if v is not None)
    assert row["non_null"] == len(lengths)
    assert row["max_length"] == max(lengths)
    for q, name in ((0.5, "p50"), (0.99, "p99")):
        rank = sum(1 for x in lengths if x <= row[name]) / len(lengths)
        assert abs(rank - q) <= 0.01, (name, rank)


def test_distinct_ids_per_day_counts_rows_exactly(spark):
    rows = [(f"id{i % 700}", T0 + timedelta(hours=i % 72)) for i in range(3000)]
    df = spark.createDataFrame(rows, "Id string, SystemModstamp timestamp")
    got = {r["day"]: (r["version_rows"], r["approx_ids"]) for r in distinct_ids_per_day(df).collect()}
    per_day = defaultdict(list)
    for rid, ts in rows:
        per_day[ts.date()].append(rid)
    assert set(got) == set(per_day)
    for day, ids in per_day.items():
        assert got[day][0] == len(ids)
        assert abs(got[day][1] - len(set(ids))) <= 0.05 * len(set(ids))


def test_duplicate_emails_ignore_case_and_surrounding_space(spark):
    rows = [("a", " Ann@X.org ", False, T0), ("b", "ann@x.org", False, T0), ("c", "ANN@X.ORG\t", False, T0),
            # d's latest version is deleted; e's address is empty; f's older address differs.
            ("d", "ann@x.org", False, T0), ("d", "ann@x.org", True, T0 + timedelta(days=1)),
            ("e", "", False, T0), ("f", "old@x.org", False, T0), ("f", "bob@y.org", False, T0 + timedelta(days=1)),
            ("g", "Bob@Y.org", False, T0), ("h", "an n@x.org", False, T0), ("i", None, False, T0)]
    df = spark.createDataFrame(rows, "Id string, Email string, IsDeleted boolean, SystemModstamp timestamp")
    got = {r["email"]: (r["contacts"], list(r["ids"])) for r in duplicate_contact_emails(df).collect()}
    assert got == {"ann@x.org": (3, ["a", "b", "c"]), "bob@y.org": (2, ["f", "g"])}


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbours_of_a_hot_key_cross_range_edges(spark, direction):
    from lakesync.operators.sequence import NEIGHBOUR, with_neighbour

    rng = random.Random(5)
    # One key holds most rows, so its sequence is cut into many ranges.
    rows = [("hot", T0 + timedelta(seconds=i), i) for i in range(2000)]
    rows += [(f"k{j}", T0 + timedelta(seconds=rng.randint(0, 10**6)), j) for j in range(300)]
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = spark.createDataFrame(rows, "Id string, ts timestamp, v int")
    got = {(r["Id"], r["ts"]): (r[NEIGHBOUR]["ts"] if r[NEIGHBOUR] else None)
           for r in with_neighbour(df, "Id", "ts", direction, ranges=16).collect()}
    by_key = defaultdict(list)
    for k, t, _ in rows:
        by_key[k].append(t)
    expected = {}
    for k, ts in by_key.items():
        ts.sort()
        for i, t in enumerate(ts):
            j = i - 1 if direction == "previous" else i + 1
            expected[(k, t.replace(tzinfo=None))] = ts[j].replace(tzinfo=None) if 0 <= j < len(ts) else None
    assert got == expected
