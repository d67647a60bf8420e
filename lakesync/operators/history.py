"""Change history: each source row is one version of a record, identified by (Id, SystemModstamp).

Latest-version lookups use one grouped aggregation per key (``max_by``) rather than a ranking
window, so Spark reduces each record's versions to one before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.time import parse_stage_ts, ts_lit, unreadable
from lakesync.operators.sequence import NEIGHBOUR, with_neighbour
from lakesync.operators.control import current_checkpoint
from lakesync.session import staged, utc
from lakesync.sources.tables import read

KEY = "Id"
VERSION = "SystemModstamp"


def latest_versions(df: DataFrame, columns: list[str] | None = None, key: str = KEY,
                    order: str = VERSION) -> DataFrame:
    """Per key, the row with the greatest ``order`` value; rows equal in key and order are copies."""
    columns = [c for c in (columns or df.columns) if c != key]
    packed = F.struct(*[F.col(f"`{c}`") for c in columns])
    return df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_v")).select(
        key, *[F.col("_v")[c].alias(c) for c in columns]
    )


def live_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest versions that are not deleted."""
    cols = list(columns or df.columns)
    if "IsDeleted" not in cols:
        cols.append("IsDeleted")
    return latest_versions(df, cols).where(~F.col("IsDeleted"))


def current_snapshot(src: DataFrame) -> DataFrame:
    """Every live record as its latest version, all source columns unchanged."""
    return live_records(src).select(*src.columns)


def deleted_ids(src: DataFrame, object_name: str) -> DataFrame:
    """Records whose latest version is deleted, with the surviving record of a merge."""
    latest = latest_versions(src, ["IsDeleted", VERSION, "MasterRecordId"])
    return latest.where(F.col("IsDeleted")).select(
        F.lit(object_name).alias("object"), KEY, F.col(VERSION).alias("deleted_at"),
        F.col("MasterRecordId").alias("master_record_id"))


def history_intervals(src: DataFrame, columns: list[str]) -> DataFrame:
    """One validity interval [valid_from, valid_to) per distinct version; NULL valid_to is current."""
    versions = src.select(KEY, VERSION, *columns).dropDuplicates([KEY, VERSION])
    nxt = with_neighbour(versions, KEY, VERSION, "next")
    return nxt.select(
        KEY, F.col(VERSION).alias("valid_from"), F.col(NEIGHBOUR)[VERSION].alias("valid_to"), *columns
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        KEY, "valid_from", "valid_to", "is_current", *columns)


def as_of(src: DataFrame, instant: datetime, columns: list[str]) -> DataFrame:
    """Every record as it stood at ``instant``: its latest version then, unless deleted."""
    past = src.where(F.col(VERSION) <= ts_lit(instant))
    cols = [VERSION, *[c for c in columns if c not in (KEY, VERSION)]]
    return live_records(past, cols).select(KEY, *cols)


def change_feed(src: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """What turns the records live at ``start`` into those live at ``end``, one row per changed record.

    The columns of ``src`` hold the version at ``end``. ``op`` is insert, update or delete, and
    ``changed_fields`` names an update's changed columns in code-point order (SystemModstamp
    aside; NULL equals NULL). Both versions come from one aggregation per record.
    """
    rest = [c for c in src.columns if c != KEY]
    row, at = F.struct(*[F.col(f"`{c}`") for c in rest]), F.col(VERSION)
    both = src.where(at <= ts_lit(end)).groupBy(KEY).agg(
        F.max_by(row, at).alias("new"), F.max_by(row, F.when(at <= ts_lit(start), at)).alias("old"))
    was, lives = (F.coalesce(~F.col(v)["IsDeleted"], F.lit(False)) for v in ("old", "new"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col("new")[c].eqNullSafe(F.col("old")[c]), F.lit(c)) for c in sorted(rest) if c != VERSION]))
    op = (F.when(lives & ~was, "insert").when(was & ~lives, "delete")
          .when(was & lives & (F.size("changed") > 0), "update"))
    feed = both.withColumn("changed", changed).withColumn("op", op).where(F.col("op").isNotNull())
    return feed.select(KEY, *[F.col("new")[c].alias(c) for c in rest], "op",
                       F.when(F.col("op") == "update", F.col("changed")).alias("changed_fields"))


def field_change_counts(src: DataFrame) -> DataFrame:
    """Per column, how many consecutive-version transitions change its value, and for how many records.

    Consecutive versions are paired by :func:`with_neighbour`, so a record with very many
    versions is spread over many tasks; two aggregation steps follow, per record, then overall.
    """
    fields = [c for c in src.columns if c not in (KEY, VERSION)]
    versions = with_neighbour(src.dropDuplicates([KEY, VERSION]), KEY, VERSION, "previous")
    prev = F.col(NEIGHBOUR)
    flags = [prev.isNotNull().alias("_t")]
    for i, c in enumerate(fields):
        flags.append((~F.col(f"`{c}`").eqNullSafe(prev[c])).alias(f"_c{i}"))
    marked = versions.select(KEY, *flags).where(F.col("_t"))
    per_id = marked.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_t"),
        *[F.count_if(F.col(f"_c{i}")).alias(f"_c{i}") for i in range(len(fields))])
    totals = per_id.agg(
        F.coalesce(F.sum("_t"), F.lit(0)).alias("_t"),
        *[F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i in range(len(fields))],
        *[F.count_if(F.col(f"_c{i}") > 0).alias(f"_i{i}") for i in range(len(fields))])
    pairs = ", ".join(f"'{c}', _c{i}, _i{i}" for i, c in enumerate(fields))
    return totals.selectExpr(
        f"stack({len(fields)}, {pairs}) as (column_name, changes, ids_changed)", "_t as transitions"
    ).select("column_name", F.col("transitions").cast("bigint"), F.col("changes").cast("bigint"),
             F.col("ids_changed").cast("bigint"))


def committed_batches(checkpoints: DataFrame, object_name: str) -> DataFrame:
    """Batch ids with a checkpoint row for the object: the batches readers may see."""
    return checkpoints.where(F.col("trg_tbl_nm") == F.lit(object_name)).select("batch_id").distinct()


def committed_stage(stage: DataFrame, checkpoints: DataFrame, object_name: str) -> DataFrame:
    """Stage rows of committed batches only."""
    return stage.join(committed_batches(checkpoints, object_name), "batch_id", "left_semi")


def _data_columns(stage: DataFrame) -> list[str]:
    return [c for c in stage.columns if c not in ("LOAD_TS", "batch_id")]


def dedupe_stage_history(stage: DataFrame) -> DataFrame:
    """Each distinct version (all data columns equal, NULL equal to NULL) once, with its first load."""
    data = _data_columns(stage)
    first = stage.groupBy(*[F.col(f"`{c}`") for c in data]).agg(
        F.min(F.struct("batch_id", "LOAD_TS")).alias("_f"))
    return first.select(*data, F.col("_f.batch_id").alias("batch_id"), F.col("_f.LOAD_TS").alias("LOAD_TS"))


def double_loaded_rows(stage: DataFrame) -> DataFrame:
    """Versions that two or more batches loaded.

    Versions of one record and time are told apart by a hash of all their columns.
    """
    data = _data_columns(stage)
    content = F.xxhash64(*[F.struct(F.lit(i), F.col(f"`{c}`")) for i, c in enumerate(data)])
    g = stage.groupBy(KEY, "LastModifiedDate", content.alias("content")).agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("loads"))
    return g.where(F.col("first_batch") != F.col("last_batch")).select(
        KEY, "LastModifiedDate", "first_batch", "last_batch", "loads")


def reconcile(source: DataFrame, stage: DataFrame) -> DataFrame:
    """Versions (Id, modification instant) whose row counts differ between source and stage.

    Both sides are counted in one grouped aggregation over their union, so NULL instants match
    each other and no join is needed.
    """
    s = source.select(KEY, F.col("LastModifiedDate").alias("last_modified"),
                      F.lit(1).alias("_s"), F.lit(0).alias("_g"))
    g = stage.select(KEY, parse_stage_ts(F.col("LastModifiedDate")).alias("last_modified"),
                     F.lit(0).alias("_s"), F.lit(1).alias("_g"))
    counts = s.unionByName(g).groupBy(KEY, "last_modified").agg(
        F.sum("_s").cast("bigint").alias("source_rows"), F.sum("_g").cast("bigint").alias("stage_rows"))
    return counts.where(F.col("source_rows") != F.col("stage_rows"))


def missed_by_checkpoint(src: DataFrame, checkpoint: datetime, run_ts: datetime) -> DataFrame:
    """Changed versions an incremental load on LastModifiedDate never picks up."""
    lmd = F.col("LastModifiedDate")
    changed = src.where((F.col(VERSION) > ts_lit(checkpoint)) & (F.col(VERSION) <= ts_lit(run_ts)))
    reason = F.when(lmd.isNull(), F.lit("null_incr")).when(lmd <= ts_lit(checkpoint), F.lit("stale_incr"))
    return changed.select(KEY, "LastModifiedDate", VERSION, reason.alias("reason")).where(
        F.col("reason").isNotNull()).dropDuplicates([KEY, VERSION])


def parse_stage_timestamps(stage: DataFrame) -> DataFrame:
    """Instants of the stage's three time columns and how many non-NULL values were unreadable."""
    names = {"created": "CreatedDate", "last_modified": "LastModifiedDate", "system_modstamp": "SystemModstamp"}
    parsed = {k: parse_stage_ts(F.col(v)) for k, v in names.items()}
    bad = sum((unreadable(F.col(v), parsed[k]) for k, v in names.items()), F.lit(0))
    return stage.select(KEY, "batch_id", *[p.alias(k) for k, p in parsed.items()], bad.cast("int").alias("bad_fields"))


def stage_current(stage: DataFrame) -> DataFrame:
    """Per record, its stage row of the highest batch, and within it the latest parsed modification time."""
    parsed = parse_stage_ts(F.col("LastModifiedDate"))
    order = F.struct(F.col("batch_id"), parsed.isNotNull(), F.coalesce(parsed, F.lit(0).cast("timestamp")))
    g = stage.groupBy(KEY).agg(F.max_by(F.struct(parsed.alias("last_modified"), F.col("IsDeleted")), order).alias("_v"))
    return g.select(KEY, "_v.last_modified", F.col("_v.IsDeleted").alias("IsDeleted"))


def merge_batch_into_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of latest versions to a current table: batch rows win, deleted ones are removed.

    ``current`` has (Id, last_modified, IsDeleted as text), ``batch`` the same with a boolean flag.
    The result has the columns of ``current`` and the origin of each row, so the next batch can be
    merged into it.
    """
    kept = current.join(batch.select(KEY), KEY, "left_anti").where(
        F.col("IsDeleted").isNull() | (F.col("IsDeleted") != "true")).select(
        KEY, "last_modified", "IsDeleted", F.lit("stage").alias("origin"))
    new = batch.where(~F.col("IsDeleted")).select(
        KEY, "last_modified", F.lit("false").alias("IsDeleted"), F.lit("batch").alias("origin"))
    return kept.unionByName(new)


# ---------------------------------------------------------------- reports over a data folder

SNAPSHOT_COLUMNS = ["Id", "IsDeleted", "MasterRecordId", "Name", "SystemModstamp", "LastModifiedDate",
                    "AnnualRevenue", "BillingAddress", "Description"]


def current_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    return current_snapshot(read(spark, root, "account_src")).select(*SNAPSHOT_COLUMNS)


def deleted_ids_report(spark: SparkSession, root: str) -> DataFrame:
    return deleted_ids(read(spark, root, "account_src"), "account").unionByName(
        deleted_ids(read(spark, root, "contact_src"), "contact"))


def account_history_intervals_report(spark: SparkSession, root: str) -> DataFrame:
    return history_intervals(read(spark, root, "account_src"), ["IsDeleted", "Name"])


def accounts_as_of_report(spark: SparkSession, root: str,
                          instant: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc)) -> DataFrame:
    return as_of(read(spark, root, "account_src"), instant, ["Name", "ParentId", "AnnualRevenue"])


def account_change_feed_report(spark: SparkSession, root: str,
                               start: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
                               end: datetime = datetime(2025, 6, 1, tzinfo=timezone.utc)) -> DataFrame:
    """The account changes of two months, written with all columns; returns what changed and when."""
    feed = staged(change_feed(read(spark, root, "account_src"), start, end), "account-changes")
    return feed.select(KEY, "op", "changed_fields", VERSION)


def field_change_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return field_change_counts(read(spark, root, "contact_src"))


def dedupe_stage_history_report(spark: SparkSession, root: str) -> DataFrame:
    stage = committed_stage(read(spark, root, "account_stage"), read(spark, root, "ing_tbl_checkpoint"), "account")
    return dedupe_stage_history(stage).select(KEY, "LastModifiedDate", VERSION, "batch_id", "LOAD_TS")


def double_loaded_rows_report(spark: SparkSession, root: str) -> DataFrame:
    stage = committed_stage(read(spark, root, "account_stage"), read(spark, root, "ing_tbl_checkpoint"), "account")
    return double_loaded_rows(stage)


def reconcile_source_to_stage_report(spark: SparkSession, root: str,
                                     checkpoint: datetime = datetime(2025, 6, 1, tzinfo=timezone.utc),
                                     last_batch: int = 10) -> DataFrame:
    utc(spark)
    src = read(spark, root, "account_src")
    src = src.where(F.col("LastModifiedDate").isNull() | (F.col("LastModifiedDate") <= ts_lit(checkpoint)))
    stage = read(spark, root, "account_stage").where(F.col("batch_id") <= last_batch)
    return reconcile(src, stage)


def missed_by_checkpoint_report(spark: SparkSession, root: str) -> DataFrame:
    return missed_by_checkpoint(read(spark, root, "account_src"), datetime(2025, 6, 1, tzinfo=timezone.utc),
                                datetime(2025, 7, 1, tzinfo=timezone.utc))


def parse_stage_timestamps_report(spark: SparkSession, root: str) -> DataFrame:
    utc(spark)
    return parse_stage_timestamps(read(spark, root, "account_stage"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST = "QUALIFY row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) = 1"

CURRENT_SNAPSHOT_SQL = f"""
SELECT Id, IsDeleted, MasterRecordId, Name, SystemModstamp, LastModifiedDate, AnnualRevenue, BillingAddress, Description
FROM (SELECT * FROM account_src {_LATEST}) WHERE NOT IsDeleted
"""

DELETED_IDS_SQL = f"""
SELECT 'account' AS object, Id, SystemModstamp AS deleted_at, MasterRecordId AS master_record_id
FROM (SELECT * FROM account_src {_LATEST}) WHERE IsDeleted
UNION ALL
SELECT 'contact', Id, SystemModstamp, MasterRecordId FROM (SELECT * FROM contact_src {_LATEST}) WHERE IsDeleted
"""

ACCOUNT_HISTORY_INTERVALS_SQL = """
WITH v AS (SELECT DISTINCT ON (Id, SystemModstamp) Id, SystemModstamp, IsDeleted, Name FROM account_src)
SELECT Id, SystemModstamp AS valid_from, lead(SystemModstamp) OVER (PARTITION BY Id ORDER BY SystemModstamp) AS valid_to,
       lead(SystemModstamp) OVER (PARTITION BY Id ORDER BY SystemModstamp) IS NULL AS is_current, IsDeleted, Name
FROM v
"""

ACCOUNTS_AS_OF_SQL = f"""
SELECT Id, SystemModstamp, Name, ParentId, AnnualRevenue FROM (
  SELECT * FROM account_src WHERE SystemModstamp <= TIMESTAMPTZ '2025-04-01 00:00:00+00' {_LATEST}
) WHERE NOT IsDeleted
"""

_COMMITTED = "batch_id IN (SELECT batch_id FROM ing_tbl_checkpoint WHERE trg_tbl_nm = 'account')"

MISSED_BY_CHECKPOINT_SQL = """
SELECT DISTINCT Id, LastModifiedDate, SystemModstamp,
       CASE WHEN LastModifiedDate IS NULL THEN 'null_incr' ELSE 'stale_incr' END AS reason
FROM account_src
WHERE SystemModstamp > TIMESTAMPTZ '2025-06-01 00:00:00+00' AND SystemModstamp <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND (LastModifiedDate IS NULL OR LastModifiedDate <= TIMESTAMPTZ '2025-06-01 00:00:00+00')
"""

_PARSE = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}[+-]\\d{{4}}') "
          "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g%z') END")

PARSE_STAGE_TIMESTAMPS_SQL = f"""
SELECT Id, batch_id, {_PARSE.format(c='CreatedDate')} AS created, {_PARSE.format(c='LastModifiedDate')} AS last_modified,
       {_PARSE.format(c='SystemModstamp')} AS system_modstamp,
       CAST((CreatedDate IS NOT NULL AND {_PARSE.format(c='CreatedDate')} IS NULL)::INT
          + (LastModifiedDate IS NOT NULL AND {_PARSE.format(c='LastModifiedDate')} IS NULL)::INT
          + (SystemModstamp IS NOT NULL AND {_PARSE.format(c='SystemModstamp')} IS NULL)::INT AS INT) AS bad_fields
FROM account_stage
"""

RECONCILE_SOURCE_TO_STAGE_SQL = f"""
WITH u AS (
  SELECT Id, LastModifiedDate AS last_modified, 1 AS s, 0 AS g FROM account_src
  WHERE LastModifiedDate IS NULL OR LastModifiedDate <= TIMESTAMPTZ '2025-06-01 00:00:00+00'
  UNION ALL
  SELECT Id, {_PARSE.format(c='LastModifiedDate')}, 0, 1 FROM account_stage WHERE batch_id <= 10
)
SELECT Id, last_modified, sum(s)::BIGINT AS source_rows, sum(g)::BIGINT AS stage_rows FROM u
GROUP BY Id, last_modified HAVING sum(s) <> sum(g)
"""
