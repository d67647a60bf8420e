"""Data checks: constraints, stage profiles, batch accounting and quarantine rules.

Column profiles are single-pass global aggregations (one partial aggregate per task, merged on
one small row), so they read the stage once whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakesync.functions.time import NEVER_LOADED, parse_stage_ts, STAGE_TS_PATTERN, ts_lit
from lakesync.functions.types import DECIMAL_TEXT
from lakesync.operators.history import committed_batches
from lakesync.session import utc, work_dir
from lakesync.sources.tables import read


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row, with how many rows hold each."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def null_count(df: DataFrame, column: str) -> Column:
    return F.count_if(F.col(f"`{column}`").isNull())


def too_long_count(column: str, max_len: int) -> Column:
    """Values longer than ``max_len`` Unicode characters."""
    return F.count_if(F.length(F.col(f"`{column}`")) > max_len)


def check_constraints(df: DataFrame, key: list[str], not_null: list[str], max_len: dict[str, int]) -> DataFrame:
    """One row per violation of a composite key, a not-null rule or a maximum text length."""
    kcols = ",".join(key)
    keys = key_violations(df, key).select(
        F.lit("key").alias("rule"), F.lit(kcols).alias("column_name"), *key, "n")
    counts = df.agg(*[null_count(df, c).alias(f"nn_{i}") for i, c in enumerate(not_null)],
                    *[too_long_count(c, n).alias(f"ml_{i}") for i, (c, n) in enumerate(max_len.items())])
    rows = [(f"nn_{i}", "not_null", c) for i, c in enumerate(not_null)] + \
           [(f"ml_{i}", "max_len", c) for i, c in enumerate(max_len)]
    pairs = ", ".join(f"'{rule}', '{col}', {alias}" for alias, rule, col in rows)
    fields = {f.name: f.dataType for f in df.schema.fields}
    other = counts.selectExpr(f"stack({len(rows)}, {pairs}) as (rule, column_name, n)").where(F.col("n") > 0)
    other = other.select("rule", "column_name", *[F.lit(None).cast(fields[k]).alias(k) for k in key],
                         F.col("n").cast("bigint").alias("n"))
    return keys.unionByName(other)


def count_loaded(stage: DataFrame) -> DataFrame:
    """Rows per load batch, repeats included, with the batch's load time."""
    return stage.groupBy("batch_id").agg(F.max("LOAD_TS").alias("load_ts"), F.count(F.lit(1)).alias("rows"))


def orphan_batches(stage: DataFrame, checkpoints: DataFrame, object_name: str) -> DataFrame:
    """Stage batches written but never committed to the checkpoint log."""
    return count_loaded(stage).join(committed_batches(checkpoints, object_name), "batch_id", "left_anti")


def batch_windows(checkpoints: DataFrame, object_name: str) -> DataFrame:
    """Per committed batch, its load window (previous batch's instant, its own instant]."""
    cp = checkpoints.where(F.col("trg_tbl_nm") == F.lit(object_name)).select("batch_id", "last_fetch_ts").distinct()
    prev = cp.select((F.col("batch_id") + 1).alias("batch_id"), F.col("last_fetch_ts").alias("window_lower"))
    return cp.join(prev, "batch_id", "left").select(
        "batch_id",
        F.when(F.col("batch_id") == 1, F.coalesce(F.col("window_lower"), ts_lit(NEVER_LOADED)))
        .otherwise(F.col("window_lower")).alias("window_lower"),
        F.col("last_fetch_ts").alias("window_upper"))


def batch_manifest(stage: DataFrame, checkpoints: DataFrame, object_name: str) -> DataFrame:
    """Per committed batch: its window, rows, distinct records, time range and rows outside the window."""
    windows = batch_windows(checkpoints, object_name)
    rows = stage.select("batch_id", "Id", parse_stage_ts(F.col("LastModifiedDate")).alias("m")).join(
        windows, "batch_id")
    inside = (F.col("m") > F.col("window_lower")) & (F.col("m") <= F.col("window_upper"))
    return rows.groupBy("batch_id", "window_lower", "window_upper").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Id").alias("distinct_ids"),
        F.min("m").alias("min_modified"), F.max("m").alias("max_modified"),
        F.count_if(~F.coalesce(inside, F.lit(False))).alias("outside"))


def list_partitions(stage: DataFrame) -> DataFrame:
    """Day partitions of a stage by the UTC date of its modification time, with row count and range."""
    m = parse_stage_ts(F.col("LastModifiedDate"))
    return stage.select(m.alias("m")).groupBy(F.to_date("m").alias("lmd_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("m").alias("min_modified"), F.max("m").alias("max_modified"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Every column with position, type, greatest text length, NULL and empty-string counts."""
    aggs = []
    rows = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        text = isinstance(f.dataType, StringType)
        aggs += [
            (F.max(F.length(c)) if text else F.lit(None).cast("int")).alias(f"l{i}"),
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(c == "") if text else F.lit(0).cast("bigint")).alias(f"e{i}"),
        ]
        rows.append(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', l{i}, n{i}, e{i}")
    wide = df.agg(*aggs)
    return wide.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) as (position, column_name, data_type, max_length, null_count, empty_count)"
    ).select(F.col("position").cast("int"), "column_name", "data_type", F.col("max_length").cast("int"),
             F.col("null_count").cast("bigint"), F.col("empty_count").cast("bigint"))


def value_length_quantiles(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Per column: non-NULL count, greatest length and approximate median and 99th percentile length.

    ``percentile_approx`` keeps a mergeable sketch per task; rank error is at most 1/accuracy.
    """
    aggs = []
    rows = []
    for i, name in enumerate(columns):
        ln = F.length(F.col(f"`{name}`"))
        aggs += [F.count(ln).alias(f"c{i}"), F.max(ln).alias(f"m{i}"),
                 F.percentile_approx(ln, [0.5, 0.99], accuracy).alias(f"q{i}")]
        rows.append(f"'{name}', c{i}, m{i}, q{i}[0], q{i}[1]")
    wide = df.agg(*aggs)
    return wide.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) as (column_name, non_null, max_length, p50, p99)").select(
        "column_name", F.col("non_null").cast("bigint"), F.col("max_length").cast("int"),
        F.col("p50").cast("int"), F.col("p99").cast("int"))


def distinct_ids_per_day(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of SystemModstamp: exact version rows and an HyperLogLog++ estimate of distinct Ids."""
    return df.groupBy(F.to_date("SystemModstamp").alias("day")).agg(
        F.count(F.lit(1)).alias("version_rows"),
        F.approx_count_distinct("Id", rsd).cast("double").alias("approx_ids"))


def record_checks(stage: DataFrame, committed: DataFrame) -> DataFrame:
    """Stage rows with the sorted names of the validity checks they fail (empty when none)."""
    flagged = stage.join(committed.select("batch_id", F.lit(True).alias("_committed")), "batch_id", "left")
    failures = F.array(
        F.when(~F.coalesce(F.col("Id").rlike(r"\A[A-Za-z0-9]{18}\z"), F.lit(False)), F.lit("id")),
        F.when(~F.coalesce(F.col("LastModifiedDate").rlike(STAGE_TS_PATTERN)
                           & parse_stage_ts(F.col("LastModifiedDate")).isNotNull(), F.lit(False)), F.lit("modified")),
        F.when(~F.coalesce(F.col("IsDeleted").isin("true", "false"), F.lit(False)), F.lit("deleted")),
        F.when(F.col("AnnualRevenue").isNotNull() & ~F.col("AnnualRevenue").rlike(DECIMAL_TEXT), F.lit("revenue")),
        F.when(F.col("_committed").isNull(), F.lit("uncommitted")),
    )
    return flagged.withColumn(
        "reasons", F.array_sort(F.filter(failures, lambda x: x.isNotNull()))).drop("_committed")


# ---------------------------------------------------------------- reports over a data folder


def check_constraints_report(spark: SparkSession, root: str) -> DataFrame:
    return check_constraints(read(spark, root, "account_src"), ["Id", "SystemModstamp"], ["LastModifiedDate"],
                             {"Description": 255})


def count_loaded_report(spark: SparkSession, root: str) -> DataFrame:
    return count_loaded(read(spark, root, "account_stage"))


def orphan_batches_report(spark: SparkSession, root: str) -> DataFrame:
    return orphan_batches(read(spark, root, "account_stage"), read(spark, root, "ing_tbl_checkpoint"), "account")


def batch_manifest_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return batch_manifest(read(spark, root, "account_stage"), read(spark, root, "ing_tbl_checkpoint"), "account")


def list_partitions_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return list_partitions(read(spark, root, "account_stage"))


def profile_columns_report(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(read(spark, root, "account_stage"))


def approx_value_length_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    stage = read(spark, root, "account_stage")
    return value_length_quantiles(stage, [c for c in stage.columns if c not in ("LOAD_TS", "batch_id")])


def approx_distinct_ids_per_day_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return distinct_ids_per_day(read(spark, root, "contact_src"))


def split_quarantine(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write passing rows and failing rows to separate outputs under ``path``.

    The checks run once: the checked rows are written a single time, split into the folders
    ``quarantined=false`` (passing) and ``quarantined=true`` (with reasons). Each side is read
    back alone through partition pruning.
    """
    checked.withColumn("quarantined", F.size("reasons") > 0).write.mode("overwrite") \
        .partitionBy("quarantined").parquet(path)
    both = checked.sparkSession.read.schema(
        checked.schema.add("quarantined", "boolean")).parquet(path)
    passing = both.where(~F.col("quarantined")).drop("quarantined", "reasons")
    bad = both.where(F.col("quarantined")).drop("quarantined")
    return passing, bad


def quarantine_bad_records_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    checked = record_checks(read(spark, root, "account_stage"),
                            committed_batches(read(spark, root, "ing_tbl_checkpoint"), "account"))
    out = work_dir(spark, "quarantine")
    _, bad = split_quarantine(checked, out)
    return bad.select("Id", "batch_id", "reasons")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECK_CONSTRAINTS_SQL = """
SELECT 'key' AS rule, 'Id,SystemModstamp' AS column_name, Id, SystemModstamp, count(*) AS n
FROM account_src GROUP BY Id, SystemModstamp HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'LastModifiedDate', NULL, NULL, count(*) FROM account_src WHERE LastModifiedDate IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'max_len', 'Description', NULL, NULL, count(*) FROM account_src WHERE length(Description) > 255 HAVING count(*) > 0
"""

COUNT_LOADED_SQL = "SELECT batch_id, max(LOAD_TS) AS load_ts, count(*) AS rows FROM account_stage GROUP BY batch_id"

ORPHAN_BATCHES_SQL = """
SELECT batch_id, max(LOAD_TS) AS load_ts, count(*) AS rows FROM account_stage
WHERE batch_id NOT IN (SELECT batch_id FROM ing_tbl_checkpoint WHERE trg_tbl_nm = 'account' AND batch_id IS NOT NULL)
GROUP BY batch_id
"""

_PARSE_LMD = ("CASE WHEN regexp_full_match(LastModifiedDate, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}[+-]\\d{4}') "
              "THEN try_strptime(LastModifiedDate, '%Y-%m-%dT%H:%M:%S.%g%z') END")

LIST_PARTITIONS_SQL = f"""
WITH p AS (SELECT {_PARSE_LMD} AS m FROM account_stage)
SELECT CAST(m AT TIME ZONE 'UTC' AS DATE) AS lmd_day, count(*) AS rows, min(m) AS min_modified, max(m) AS max_modified
FROM p GROUP BY 1
"""

BATCH_MANIFEST_SQL = f"""
WITH cp AS (SELECT DISTINCT batch_id, last_fetch_ts FROM ing_tbl_checkpoint WHERE trg_tbl_nm = 'account'),
w AS (
  SELECT c.batch_id,
         CASE WHEN c.batch_id = 1 THEN coalesce(p.last_fetch_ts, TIMESTAMPTZ '1900-01-01 00:00:00+00') ELSE p.last_fetch_ts END AS window_lower,
         c.last_fetch_ts AS window_upper
  FROM cp c LEFT JOIN cp p ON p.batch_id = c.batch_id - 1
),
s AS (SELECT batch_id, Id, {_PARSE_LMD} AS m FROM account_stage)
SELECT w.batch_id, w.window_lower, w.window_upper, count(*) AS rows, count(DISTINCT s.Id) AS distinct_ids,
       min(m) AS min_modified, max(m) AS max_modified,
       count(*) FILTER (WHERE NOT coalesce(m > w.window_lower AND m <= w.window_upper, false)) AS outside
FROM s JOIN w ON w.batch_id = s.batch_id
GROUP BY w.batch_id, w.window_lower, w.window_upper
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
WITH c AS (SELECT DISTINCT batch_id FROM ing_tbl_checkpoint WHERE trg_tbl_nm = 'account'),
r AS (
  SELECT s.Id, s.batch_id, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(s.Id, '[A-Za-z0-9]{{18}}'), false) THEN 'id' END,
    CASE WHEN ({_PARSE_LMD}) IS NULL THEN 'modified' END,
    CASE WHEN NOT coalesce(s.IsDeleted IN ('true', 'false'), false) THEN 'deleted' END,
    CASE WHEN s.AnnualRevenue IS NOT NULL AND NOT regexp_full_match(s.AnnualRevenue, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN 'revenue' END,
    CASE WHEN c.batch_id IS NULL THEN 'uncommitted' END], lambda x: x IS NOT NULL)) AS reasons
  FROM account_stage s LEFT JOIN c ON c.batch_id = s.batch_id
)
SELECT * FROM r WHERE len(reasons) > 0
"""
