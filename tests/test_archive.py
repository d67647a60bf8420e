"""Archives give back every value, and the PostgreSQL script has the names and types of the mapping."""

from __future__ import annotations

import csv
import gzip
import json
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from lakesync.plans.archive import WRITE_OPTIONS, archive_by_month, read_archive
from lakesync.plans.postgres import table_statements

TEXTS = [None, "", " ", " a ", '"', '""', 'a "b" c', "\\", '\\"', "a\\", "x,y", "line\nend", "cr\rlf\r\n", "\n", "é 日本 \U0001f600", "#x", "null", "\t", "'", '",\n"', "\\N"]


@pytest.mark.parametrize("file_format", WRITE_OPTIONS)
def test_archives_give_back_every_value(spark, tmp_path, file_format):
    path, times = str(tmp_path / "a"), [None, datetime(2025, 1, 31, 23, 59, 59, 999999, timezone.utc), datetime(2025, 2, 1, tzinfo=timezone.utc)]
    rows = [(a, b, times[(i + j) % 3], (a, None), True, 1.5) for i, a in enumerate(TEXTS) for j, b in enumerate(TEXTS)]
    df = spark.createDataFrame([*rows, rows[0]], "a string, b string, changed timestamp, place struct<city: string, zip: string>, flag boolean, n double")
    archive_by_month(df, "changed", path, file_format)
    archive_by_month(df.where("month(changed) = 2"), "changed", path, file_format)  # a month again
    found = read_archive(spark, path, file_format, df.schema).selectExpr("a", "b", "unix_micros(changed)", "month", "flag", "n").collect()
    micros = lambda t: t and round(t.timestamp()) * 10**6 + (-1 if t.microsecond else 0)
    month = lambda t: t and date(t.year, t.month, 1)
    assert Counter(map(tuple, found)) == Counter((a, b, micros(t), month(t), True, 1.5) for a, b, t, *_ in [*rows, rows[0]])


@pytest.mark.parametrize("file_format,rows_of", [("csv", csv.DictReader), ("json", lambda lines: map(json.loads, lines))])
def test_text_archives_are_small_and_plain_tools_read_them(spark, tmp_path, file_format, rows_of):
    df = spark.range(3000).selectExpr("cast(id AS string) AS a_column_with_a_long_name", "'the same words' AS b", "timestamp'2025-02-01 10:00:00Z' AS changed")
    archive_by_month(df, "changed", str(tmp_path / "a"), file_format)
    files = [*(tmp_path / "a" / "month=2025-02-01").glob("part-*")]
    found = [r for f in files for r in rows_of(gzip.open(f, "rt", encoding="utf-8", newline=""))]
    assert sorted(int(r["a_column_with_a_long_name"]) for r in found) == [*range(3000)]
    assert {(r["b"], r["changed"]) for r in found} == {("the same words", "2025-02-01T10:00:00.000000Z")}
    assert sum(f.stat().st_size for f in files) < 3000 * 20


def test_the_script_creates_the_mapped_tables(spark):
    tables = spark.createDataFrame([("a", "s", 'T"1', True), ("b", "s", "b", None)], "src_tbl_nm string, trg_schema string, trg_tbl_nm string, isenabled boolean")
    columns = spark.createDataFrame(
        [("a", "Z", "z", "decimal(18, 2)", 2), ("a", "Y", None, None, None), ("a", "X", "x y", "INT", None), ("a", "W", "w", "varchar(9)", 1), ("a", "V", "v", "Date", 3)],
        "src_tbl_nm string, src_tbl_col string, trg_tbl_col string, trg_col_type string, ordinal int")
    statements, script = table_statements(tables, columns)
    expected = 'CREATE TABLE "s"."T""1" ("w" text, "z" numeric(18,2), "v" date, "x y" integer, "Y" text, "LOAD_TS" timestamp, "batch_id" bigint)'
    assert statements == [("a", expected)]
    assert script == f'CREATE SCHEMA IF NOT EXISTS "s";\n{expected};\n'
    with pytest.raises(ValueError, match="'a'"):
        table_statements(tables, columns.limit(0))
