"""Per-row shaping of source objects into stage form.

Every function here is a narrow transformation: it keeps the source's partitioning, adds no
shuffle and compiles into the scan's whole-stage code.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.text import nested_to_json, to_text
from lakesync.functions.time import ntz_lit, ts_lit
from lakesync.functions.types import is_text_type, spark_type, text_to_type, trimmed
from lakesync.operators.control import mapping_rows
from lakesync.session import utc
from lakesync.sources.tables import read

log = logging.getLogger(__name__)

Mapping = list[tuple[str, str, "str | None"]]


def _source(df: DataFrame, name: str) -> Column:
    """The source column named exactly ``name``; NULL text when the source lacks it."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def project_columns(df: DataFrame, mapping: Mapping) -> DataFrame:
    """Exactly the configured source columns, in mapping order, under their source names."""
    return df.select(*[_source(df, src).alias(src) for src, _, _ in mapping])


def align_to_target(df: DataFrame, mapping: Mapping) -> DataFrame:
    """Read each source name and write it under its target name; unmapped fields drop out."""
    return df.select(*[_source(df, src).alias(trg) for src, trg, _ in mapping])


def stage_values(df: DataFrame, mapping: Mapping) -> list[Column]:
    """Stage form of each mapped column: text for columns declared TEXT, VARCHAR(n) or undeclared, else the declared type.

    Typed source values convert to the declared type (NULL when they do not); text sources go
    through the text conversion rules of :func:`lakesync.functions.types.text_to_type`.
    """
    types = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for src, trg, declared in mapping:
        value = _source(df, src)
        if src not in fields:
            out.append(value.cast(spark_type(declared)).alias(trg))
        elif is_text_type(declared):
            out.append(to_text(value, fields[src]).alias(trg))
        elif types[src] == "string":
            out.append(text_to_type(value, spark_type(declared)).alias(trg))
        else:
            out.append(value.try_cast(spark_type(declared)).alias(trg))
    return out


def shape_stage(df: DataFrame, mapping: Mapping) -> DataFrame:
    """Rows in stage form, see :func:`stage_values`."""
    return df.select(*stage_values(df, mapping))


def stamp_load_ts(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add ``LOAD_TS``: the run time in UTC as time without zone, one value for the whole batch."""
    return df.withColumn("LOAD_TS", ntz_lit(run_ts))


def stage_batch(df: DataFrame, mapping: Mapping, run_ts: datetime, batch_id: int) -> DataFrame:
    """Stage rows of one batch: shaped columns, then ``LOAD_TS`` and ``batch_id``."""
    return stamp_load_ts(shape_stage(df, mapping), run_ts).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def filter_incremental(df: DataFrame, incr_col: str, lower: datetime, upper: datetime | None = None) -> DataFrame:
    """Rows changed strictly after ``lower`` and, with a bound, at most at ``upper``; NULL drops out."""
    c = F.col(f"`{incr_col}`")
    cond = c > ts_lit(lower)
    if upper is not None:
        cond = cond & (c <= ts_lit(upper))
    return df.where(cond)


def load_full(df: DataFrame, incr_col: str, upper: datetime | None = None) -> DataFrame:
    """Every row for a first load, NULL modification times included, up to ``upper`` if given."""
    if upper is None:
        return df
    c = F.col(f"`{incr_col}`")
    return df.where(c.isNull() | (c <= ts_lit(upper)))


def select_window(df: DataFrame, incr_col: str | None, lower: datetime | None, upper: datetime | None,
                  full: bool) -> DataFrame:
    """The rows one run loads: a full load, or the incremental window ``(lower, upper]``."""
    if full or incr_col is None:
        return load_full(df, incr_col, upper) if incr_col else df
    return filter_incremental(df, incr_col, lower, upper)


def scalars_to_text(df: DataFrame, names: list[str]) -> list[Column]:
    """Text of scalar columns: strings unchanged, booleans true/false, numbers their digits."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return [to_text(F.col(n), fields[n]) for n in names]


def cast_declared(stage: DataFrame, mapping: Mapping) -> tuple[DataFrame, list[str]]:
    """Convert staged text columns to their declared non-text types.

    Returns the stage with each converted column under its target name (replacing the source
    column) and the list of converted target names.
    """
    typed = [(s, t, d) for s, t, d in mapping if not is_text_type(d) and s in stage.columns]
    sources = {s for s, _, _ in typed}
    cols = [F.col(f"`{c}`") for c in stage.columns if c not in sources]
    converted = []
    for src, trg, declared in typed:
        cols.append(text_to_type(F.col(f"`{src}`"), spark_type(declared)).alias(trg))
        converted.append(trg)
    return stage.select(*cols), converted


def cast_failures(stage: DataFrame, mapping: Mapping) -> DataFrame:
    """Per converted column, the number of non-empty values that failed to convert."""
    typed = [(s, t, d) for s, t, d in mapping if not is_text_type(d) and s in stage.columns]
    aggs = []
    for src, trg, declared in typed:
        v = F.col(f"`{src}`")
        bad = (trimmed(v) != "") & text_to_type(v, spark_type(declared)).isNull()
        aggs.append(F.count_if(bad).alias(trg))
    wide = stage.agg(*aggs)
    pairs = ", ".join(f"'{t}', `{t}`" for _, t, _ in typed)
    return wide.selectExpr(f"stack({len(typed)}, {pairs}) as (column_name, failed)")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union by column name: every version and every repeat survives."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- reports over a data folder

RUN_TS = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _account(spark: SparkSession, root: str) -> tuple[DataFrame, Mapping]:
    return read(spark, root, "account_src"), mapping_rows(read(spark, root, "ing_tbl_columns"), "account")


def project_columns_report(spark: SparkSession, root: str) -> DataFrame:
    src, mapping = _account(spark, root)
    return project_columns(src, mapping).select(
        "Id", "IsDeleted", "Name", "BillingAddress", "AnnualRevenue", "LastModifiedDate",
        "SLAExpirationDate__c", "Region__c")


def align_to_target_report(spark: SparkSession, root: str) -> DataFrame:
    src, mapping = _account(spark, root)
    return align_to_target(src, mapping).select(
        "Id", "isdeleted", "account_name", "BillingAddress", "AnnualRevenue", "LastModifiedDate",
        "YearStarted", "Region__c")


def filter_incremental_report(spark: SparkSession, root: str,
                              lower: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
                              upper: datetime = datetime(2025, 5, 1, tzinfo=timezone.utc)) -> DataFrame:
    return filter_incremental(read(spark, root, "contact_src"), "LastModifiedDate", lower, upper).select(
        "Id", "AccountId", "LastModifiedDate", "SystemModstamp")


def load_full_report(spark: SparkSession, root: str,
                     upper: datetime = datetime(2025, 3, 1, tzinfo=timezone.utc)) -> DataFrame:
    return load_full(read(spark, root, "account_src"), "LastModifiedDate", upper).select(
        "Id", "LastModifiedDate", "SystemModstamp")


def nested_to_json_report(spark: SparkSession, root: str) -> DataFrame:
    src = read(spark, root, "account_src")
    return src.select("Id", "SystemModstamp",
                      nested_to_json(F.col("BillingAddress")).alias("billing_json"),
                      nested_to_json(F.col("ShippingAddress")).alias("shipping_json"))


def scalars_to_text_report(spark: SparkSession, root: str) -> DataFrame:
    src = read(spark, root, "account_src")
    name, deleted, revenue, employees = scalars_to_text(
        src, ["Name", "IsDeleted", "AnnualRevenue", "NumberOfEmployees"])
    return src.select("Id", "SystemModstamp", name.alias("name_text"), deleted.alias("deleted_text"),
                      revenue.alias("revenue_text"), employees.alias("employees_text"))


def stamp_load_ts_report(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return stamp_load_ts(read(spark, root, "contact_src").select("Id", "SystemModstamp"), run_ts)


def cast_declared_report(spark: SparkSession, root: str) -> DataFrame:
    stage = read(spark, root, "account_stage")
    mapping = mapping_rows(read(spark, root, "ing_tbl_columns"), "account")
    stage = stage.select("Id", "batch_id", *[s for s, _, d in mapping if not is_text_type(d) and s in stage.columns])
    typed, names = cast_declared(stage, mapping)
    for row in cast_failures(stage, mapping).collect():  # one row per converted column
        log.info("%s: %d values did not convert", row["column_name"], row["failed"])
    return typed.select("Id", "batch_id", *names)


def union_batches_report(spark: SparkSession, root: str) -> DataFrame:
    """Committed stage batches plus a new batch in stage text form; versions per record."""
    utc(spark)
    stage = read(spark, root, "account_stage").where(F.col("batch_id") <= 10)
    src = read(spark, root, "account_src")
    new = filter_incremental(src, "LastModifiedDate", datetime(2025, 6, 1, tzinfo=timezone.utc), RUN_TS)
    data_cols = [c for c in stage.columns if c not in ("LOAD_TS", "batch_id")]
    fields = {f.name: f.dataType for f in src.schema.fields}
    new_stage = new.select(*[to_text(F.col(c), fields[c]).alias(c) for c in data_cols if c in fields])
    tagged = union_batches(stage.withColumn("side", F.lit("stage")),
                           new_stage.withColumn("side", F.lit("batch")))
    return tagged.groupBy("Id").agg(
        F.count_if(F.col("side") == "stage").alias("stage_rows"),
        F.count_if(F.col("side") == "batch").alias("batch_rows"),
        F.count(F.lit(1)).alias("versions"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

FILTER_INCREMENTAL_SQL = """
SELECT Id, AccountId, LastModifiedDate, SystemModstamp FROM contact_src
WHERE LastModifiedDate > TIMESTAMPTZ '2025-04-01 00:00:00+00' AND LastModifiedDate <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
"""

LOAD_FULL_SQL = """
SELECT Id, LastModifiedDate, SystemModstamp FROM account_src
WHERE LastModifiedDate IS NULL OR LastModifiedDate <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""

STAMP_LOAD_TS_SQL = """
SELECT Id, SystemModstamp, TIMESTAMP '2025-07-01 00:00:00' AS LOAD_TS FROM contact_src
"""

UNION_BATCHES_SQL = """
WITH u AS (
  SELECT Id, 1 AS s, 0 AS b FROM account_stage WHERE batch_id <= 10
  UNION ALL
  SELECT Id, 0, 1 FROM account_src
  WHERE LastModifiedDate > TIMESTAMPTZ '2025-06-01 00:00:00+00' AND LastModifiedDate <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT Id, sum(s)::BIGINT AS stage_rows, sum(b)::BIGINT AS batch_rows, count(*) AS versions FROM u GROUP BY Id
"""
