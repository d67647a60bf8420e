"""Control tables: registry, column mapping and checkpoint log.

These tables are configuration: a handful of rows per replicated object. Joins against them are
left to the optimizer, which broadcasts them once their measured size is known to be small.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.time import NEVER_LOADED, hours_between, iso_utc, ts_lit
from lakesync.session import utc
from lakesync.sources.tables import read

# Defaults the control tables declare for omitted columns.
CONTROL_DEFAULTS = {
    "ing_tbl_list": {"isenabled": True},
    "ing_tbl_columns": {"trg_col_type": "VARCHAR(255)"},
    "ing_tbl_checkpoint": {"last_fetch_ts": datetime(1, 1, 1, tzinfo=timezone.utc)},
}

SAFE_IDENTIFIER = r"\A[A-Za-z0-9_]{1,255}\z"


# ---------------------------------------------------------------- registry


def filter_enabled(tables: DataFrame) -> DataFrame:
    """Registry rows whose flag is true; false and NULL both mean skip."""
    return tables.where(F.col("isenabled"))


def apply_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each omitted column with its declared default. Present columns, NULLs included, stay."""
    missing = {}
    for name, value in defaults.items():
        if name in df.columns:
            continue
        missing[name] = ts_lit(value) if isinstance(value, datetime) else F.lit(value)
    return df.withColumns(missing) if missing else df


def route_target(tables: DataFrame) -> DataFrame:
    """Configured destination of each enabled object, with a check that its parts are safe names."""
    safe = F.col("trg_schema").rlike(SAFE_IDENTIFIER) & F.col("trg_tbl_nm").rlike(SAFE_IDENTIFIER)
    return filter_enabled(tables).select(
        "src_tbl_nm",
        F.concat_ws(".", "trg_schema", "trg_tbl_nm").alias("destination"),
        F.coalesce(safe, F.lit(False)).alias("valid"),
    )


# ---------------------------------------------------------------- column mapping


def _order_key() -> Column:
    """Mapping order: by ordinal, rows without one after them by source name (code points)."""
    return F.struct(
        F.col("ordinal").isNull().alias("k0"),
        F.coalesce(F.col("ordinal"), F.lit(0)).alias("k1"),
        F.col("src_tbl_col").alias("k2"),
    )


def collect_columns(columns: DataFrame) -> DataFrame:
    """Per object, its source and target column names in mapping order, and a select list."""
    ordered = columns.groupBy("src_tbl_nm").agg(
        F.array_sort(
            F.collect_list(F.struct(_order_key().alias("k"), "src_tbl_col", "trg_tbl_col"))
        ).alias("m")
    )
    return ordered.select(
        "src_tbl_nm",
        F.transform("m", lambda x: x["src_tbl_col"]).alias("source_columns"),
        F.transform("m", lambda x: x["trg_tbl_col"]).alias("target_columns"),
        F.array_join(F.transform("m", lambda x: x["src_tbl_col"]), ", ").alias("select_list"),
    )


def declared_spark_type(declared: Column) -> Column:
    """Spark type name of a declared type, as a column; names compare without regard to case."""
    t = F.upper(F.trim(declared))
    dec = r"^DECIMAL\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$"
    return (
        F.when(declared.isNull() | (t == "TEXT") | t.rlike(r"^VARCHAR\s*\(\s*\d+\s*\)$"), F.lit("string"))
        .when(t.rlike(dec), F.concat(F.lit("decimal("), F.regexp_extract(t, dec, 1).cast("int").cast("string"),
                                     F.lit(","), F.regexp_extract(t, dec, 2).cast("int").cast("string"), F.lit(")")))
        .when(t.isin("INT", "INTEGER"), F.lit("int"))
        .otherwise(F.lower(t))
    )


def derive_stage_schema(columns: DataFrame) -> DataFrame:
    """Stage columns of each mapped object: mapped targets in mapping order, then LOAD_TS, batch_id."""
    ordered = columns.groupBy("src_tbl_nm").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    _order_key().alias("k"),
                    F.col("trg_tbl_col").alias("column_name"),
                    declared_spark_type(F.col("trg_col_type")).alias("data_type"),
                )
            )
        ).alias("m")
    )
    tail = F.array(
        F.struct(F.lit(None).alias("k"), F.lit("LOAD_TS").alias("column_name"), F.lit("timestamp_ntz").alias("data_type")),
        F.struct(F.lit(None).alias("k"), F.lit("batch_id").alias("column_name"), F.lit("bigint").alias("data_type")),
    )
    cols = F.transform("m", lambda x: F.struct(x["column_name"].alias("column_name"), x["data_type"].alias("data_type")))
    tail_cols = F.transform(tail, lambda x: F.struct(x["column_name"].alias("column_name"), x["data_type"].alias("data_type")))
    return ordered.select("src_tbl_nm", F.posexplode(F.concat(cols, tail_cols)).alias("pos", "c")).select(
        "src_tbl_nm",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.data_type").alias("data_type"),
    )


def mapping_null_targets(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Mapping rows whose target column is NULL, with the enabled flag of their object.

    A run would write such a column under its source name.
    """
    flags = tables.select("src_tbl_nm", "isenabled")
    unnamed = columns.where(F.col("trg_tbl_col").isNull()).select("src_tbl_nm", "src_tbl_col", "trg_tbl_nm")
    return unnamed.join(flags, "src_tbl_nm", "left")


def find_unmapped(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Enabled objects with no mapping row (names match exactly)."""
    return filter_enabled(tables).join(
        columns.select("src_tbl_nm").distinct(), "src_tbl_nm", "left_anti"
    ).select("src_tbl_nm")


def mapping_rows(columns: DataFrame, object_name: str) -> list[tuple[str, str, str | None]]:
    """One object's mapping as (source column, target column, declared type), in mapping order.

    The mapping is configuration of a few dozen rows per object, so it is collected to build
    the projection of the load plan. A row without a target name writes under its source name.
    """
    rows = (
        columns.where(F.col("src_tbl_nm") == F.lit(object_name))
        .select(_order_key().alias("k"), "src_tbl_col",
                F.coalesce("trg_tbl_col", "src_tbl_col").alias("trg_tbl_col"), "trg_col_type")
        .orderBy("k")
        .collect()
    )
    return [(r["src_tbl_col"], r["trg_tbl_col"], r["trg_col_type"]) for r in rows]


# ---------------------------------------------------------------- checkpoint log


def max_checkpoint(checkpoints: DataFrame) -> DataFrame:
    """Greatest recorded fetch instant per checkpoint name, ignoring batch order."""
    return checkpoints.groupBy("trg_tbl_nm").agg(F.max("last_fetch_ts").alias("max_fetch_ts"))


def current_checkpoint(checkpoints: DataFrame) -> DataFrame:
    """Per object, the instant of its highest batch_id (``checkpoint``) and that id (``last_batch_id``).

    Of several rows with that id, the latest instant counts.
    """
    newest = F.when(F.col("batch_id").isNotNull(), F.struct("batch_id", "last_fetch_ts"))
    return checkpoints.groupBy("trg_tbl_nm").agg(
        F.max_by("last_fetch_ts", newest).alias("checkpoint"),
        F.max("batch_id").alias("last_batch_id"),
    )


def is_never_loaded(ts: Column) -> Column:
    """True for a missing checkpoint or one at or before the 1900 "never loaded" value."""
    return ts.isNull() | (ts <= ts_lit(NEVER_LOADED))


def resolve_load_mode(tables: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per registered object: effective checkpoint, and 'full' or 'incremental' for the next run."""
    cur = current_checkpoint(checkpoints)
    joined = tables.join(cur, tables["src_tbl_nm"] == cur["trg_tbl_nm"], "left")
    eff = F.coalesce(cur["checkpoint"], ts_lit(NEVER_LOADED))
    return joined.select(
        tables["src_tbl_nm"],
        eff.alias("effective_checkpoint"),
        F.when((eff <= ts_lit(NEVER_LOADED)) | tables["incr_col"].isNull(), F.lit("full"))
        .otherwise(F.lit("incremental"))
        .alias("mode"),
    )


def join_load_config(tables: DataFrame, columns: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each enabled object with its ordered source columns and current checkpoint (NULL if none)."""
    cols = collect_columns(columns).select("src_tbl_nm", "source_columns")
    cur = current_checkpoint(checkpoints)
    enabled = filter_enabled(tables)
    j = enabled.join(cols, "src_tbl_nm", "left").join(
        cur, enabled["src_tbl_nm"] == cur["trg_tbl_nm"], "left"
    )
    return j.select(
        enabled["src_tbl_nm"],
        enabled["trg_schema"],
        enabled["trg_tbl_nm"],
        enabled["incr_col"],
        F.coalesce(F.col("source_columns"), F.array().cast("array<string>")).alias("source_columns"),
        cur["checkpoint"],
    )


def stale_checkpoints(tables: DataFrame, checkpoints: DataFrame, as_of: datetime,
                      limit_hours: int) -> DataFrame:
    """Hours since each enabled object's current checkpoint, flagged past the freshness limit."""
    cur = current_checkpoint(checkpoints)
    enabled = filter_enabled(tables)
    j = enabled.join(cur, enabled["src_tbl_nm"] == cur["trg_tbl_nm"], "left")
    cp = F.when(~is_never_loaded(cur["checkpoint"]), cur["checkpoint"])
    age = hours_between(ts_lit(as_of), cp)
    return j.select(
        enabled["src_tbl_nm"],
        cp.alias("checkpoint"),
        age.alias("age_hours"),
        (cp.isNull() | (age > F.lit(limit_hours))).alias("stale"),
    )


def checkpoint_regressions(checkpoints: DataFrame) -> DataFrame:
    """Commits whose instant is earlier than that of the nearest lower batch with an instant."""
    w = (
        Window.partitionBy("trg_tbl_nm")
        .orderBy("batch_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rows = checkpoints.select("trg_tbl_nm", "last_fetch_ts", "batch_id").distinct()
    prev = F.last("last_fetch_ts", ignorenulls=True).over(w)
    return (
        rows.withColumn("previous_ts", prev)
        .where(F.col("last_fetch_ts") < F.col("previous_ts"))
        .select(
            "trg_tbl_nm",
            "batch_id",
            "last_fetch_ts",
            "previous_ts",
            hours_between(F.col("previous_ts"), F.col("last_fetch_ts")).alias("overlap_hours"),
        )
    )


def upsert_by_key(current: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Insert new keys and replace existing ones; the update wins whatever its values.

    ``updates`` must be unique on ``key``.
    """
    return current.join(updates.select(*key), key, "left_anti").unionByName(updates)


def format_iso_ts(checkpoints: DataFrame) -> DataFrame:
    """Each checkpoint row with its instant as ISO-8601 text, as used in an incremental bound."""
    return checkpoints.select(
        "trg_tbl_nm", "batch_id",
        F.when(F.col("last_fetch_ts").isNotNull(), iso_utc(F.col("last_fetch_ts"))).alias("iso_ts"),
    )


# ---------------------------------------------------------------- reports over a data folder


def filter_enabled_report(spark: SparkSession, root: str) -> DataFrame:
    return filter_enabled(read(spark, root, "ing_tbl_list"))


def apply_defaults_report(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows arriving without their flag get the default; rows given in full keep theirs."""
    tables = read(spark, root, "ing_tbl_list")
    defaults = CONTROL_DEFAULTS["ing_tbl_list"]
    omitted = apply_defaults(tables.drop("isenabled"), defaults).withColumn("origin", F.lit("omitted"))
    given = apply_defaults(tables, defaults).withColumn("origin", F.lit("given"))
    return omitted.unionByName(given).select("src_tbl_nm", "origin", "isenabled")


def join_load_config_report(spark: SparkSession, root: str) -> DataFrame:
    return join_load_config(read(spark, root, "ing_tbl_list"), read(spark, root, "ing_tbl_columns"),
                            read(spark, root, "ing_tbl_checkpoint"))


def mapping_null_targets_report(spark: SparkSession, root: str) -> DataFrame:
    return mapping_null_targets(read(spark, root, "ing_tbl_columns"), read(spark, root, "ing_tbl_list"))


def find_unmapped_report(spark: SparkSession, root: str) -> DataFrame:
    return find_unmapped(read(spark, root, "ing_tbl_list"), read(spark, root, "ing_tbl_columns"))


def max_checkpoint_report(spark: SparkSession, root: str) -> DataFrame:
    return max_checkpoint(read(spark, root, "ing_tbl_checkpoint"))


def collect_columns_report(spark: SparkSession, root: str) -> DataFrame:
    return collect_columns(read(spark, root, "ing_tbl_columns"))


def resolve_load_mode_report(spark: SparkSession, root: str) -> DataFrame:
    return resolve_load_mode(read(spark, root, "ing_tbl_list"), read(spark, root, "ing_tbl_checkpoint"))


def stale_checkpoints_report(spark: SparkSession, root: str,
                             as_of: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc),
                             limit_hours: int = 14 * 24) -> DataFrame:
    utc(spark)
    return stale_checkpoints(read(spark, root, "ing_tbl_list"), read(spark, root, "ing_tbl_checkpoint"),
                             as_of, limit_hours)


def checkpoint_regressions_report(spark: SparkSession, root: str) -> DataFrame:
    return checkpoint_regressions(read(spark, root, "ing_tbl_checkpoint"))


def route_target_report(spark: SparkSession, root: str) -> DataFrame:
    return route_target(read(spark, root, "ing_tbl_list"))


def derive_stage_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return derive_stage_schema(read(spark, root, "ing_tbl_columns"))


def format_iso_ts_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return format_iso_ts(read(spark, root, "ing_tbl_checkpoint"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CURRENT_CHECKPOINT_CTE = """
cur AS (
  SELECT trg_tbl_nm, arg_max(last_fetch_ts, batch_id) AS checkpoint, max(batch_id) AS last_batch_id
  FROM ing_tbl_checkpoint GROUP BY trg_tbl_nm
)"""

FILTER_ENABLED_SQL = "SELECT * FROM ing_tbl_list WHERE isenabled"

MAPPING_NULL_TARGETS_SQL = """
SELECT c.src_tbl_nm, c.src_tbl_col, c.trg_tbl_nm, t.isenabled
FROM ing_tbl_columns c LEFT JOIN ing_tbl_list t ON t.src_tbl_nm = c.src_tbl_nm
WHERE c.trg_tbl_col IS NULL
"""

FIND_UNMAPPED_SQL = """
SELECT src_tbl_nm FROM ing_tbl_list t WHERE isenabled
AND NOT EXISTS (SELECT 1 FROM ing_tbl_columns c WHERE c.src_tbl_nm = t.src_tbl_nm)
"""

MAX_CHECKPOINT_SQL = """
SELECT trg_tbl_nm, max(last_fetch_ts) AS max_fetch_ts FROM ing_tbl_checkpoint GROUP BY trg_tbl_nm
"""

APPLY_DEFAULTS_SQL = """
SELECT src_tbl_nm, 'omitted' AS origin, true AS isenabled FROM ing_tbl_list
UNION ALL
SELECT src_tbl_nm, 'given' AS origin, isenabled FROM ing_tbl_list
"""

ROUTE_TARGET_SQL = """
SELECT src_tbl_nm, trg_schema || '.' || trg_tbl_nm AS destination,
       coalesce(regexp_full_match(trg_schema, '[A-Za-z0-9_]{1,255}')
                AND regexp_full_match(trg_tbl_nm, '[A-Za-z0-9_]{1,255}'), false) AS valid
FROM ing_tbl_list WHERE isenabled
"""

RESOLVE_LOAD_MODE_SQL = f"""
WITH {CURRENT_CHECKPOINT_CTE}
SELECT t.src_tbl_nm,
       coalesce(cur.checkpoint, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS effective_checkpoint,
       CASE WHEN coalesce(cur.checkpoint, TIMESTAMPTZ '1900-01-01 00:00:00+00')
                 <= TIMESTAMPTZ '1900-01-01 00:00:00+00' OR t.incr_col IS NULL
            THEN 'full' ELSE 'incremental' END AS mode
FROM ing_tbl_list t LEFT JOIN cur ON cur.trg_tbl_nm = t.src_tbl_nm
"""

STALE_CHECKPOINTS_SQL = f"""
WITH {CURRENT_CHECKPOINT_CTE},
s AS (
  SELECT t.src_tbl_nm,
         CASE WHEN cur.checkpoint > TIMESTAMPTZ '1900-01-01 00:00:00+00' THEN cur.checkpoint END AS checkpoint
  FROM ing_tbl_list t LEFT JOIN cur ON cur.trg_tbl_nm = t.src_tbl_nm WHERE t.isenabled
)
SELECT src_tbl_nm, checkpoint,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(checkpoint)) / 3600000000) AS BIGINT) AS age_hours,
       checkpoint IS NULL OR floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(checkpoint)) / 3600000000) > 336 AS stale
FROM s
"""

CHECKPOINT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT trg_tbl_nm, last_fetch_ts, batch_id FROM ing_tbl_checkpoint),
p AS (
  SELECT a.trg_tbl_nm, a.batch_id, a.last_fetch_ts,
         (SELECT arg_max(b.last_fetch_ts, b.batch_id) FROM d b
          WHERE b.trg_tbl_nm = a.trg_tbl_nm AND b.batch_id < a.batch_id AND b.last_fetch_ts IS NOT NULL) AS previous_ts
  FROM d a
)
SELECT trg_tbl_nm, batch_id, last_fetch_ts, previous_ts,
       CAST(floor((epoch_us(previous_ts) - epoch_us(last_fetch_ts)) / 3600000000) AS BIGINT) AS overlap_hours
FROM p WHERE last_fetch_ts < previous_ts
"""

FORMAT_ISO_TS_SQL = """
SELECT trg_tbl_nm, batch_id,
       CASE WHEN last_fetch_ts IS NULL THEN NULL
            ELSE strftime(last_fetch_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
                 || CASE WHEN microsecond(last_fetch_ts AT TIME ZONE 'UTC') % 1000000 <> 0
                         THEN '.' || lpad(CAST(microsecond(last_fetch_ts AT TIME ZONE 'UTC') % 1000000 AS VARCHAR), 6, '0')
                         ELSE '' END
                 || '+00:00' END AS iso_ts
FROM ing_tbl_checkpoint
"""
