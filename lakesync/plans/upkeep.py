"""Upkeep of written tables: new columns filled in, deleted records erased, current records kept up to date.

Each job writes a new version and leaves the current one readable until the new one is complete, so
an interrupted job is simply run again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.time import parse_stage_ts
from lakesync.operators.control import mapping_rows
from lakesync.operators.history import KEY, VERSION, latest_versions
from lakesync.operators.transforms import Mapping, select_window
from lakesync.plans.landed import shape_records
from lakesync.session import staged, utc, work_dir
from lakesync.sinks import lake
from lakesync.sinks.buckets import upsert_newest
from lakesync.sources.pages import field_or_null, parse_landings
from lakesync.sources.tables import read


def added_columns(stage: DataFrame, mapping: Mapping) -> Mapping:
    """Mapped columns that the stage has neither under their source nor under their target name."""
    return [(src, trg, declared) for src, trg, declared in mapping if not {src, trg} & set(stage.columns)]


def backfill_columns(stage: DataFrame, responses: DataFrame, mapping: Mapping) -> DataFrame:
    """The stage history with its newly mapped columns, filled from a full scan of the service.

    Every version of a record gets the values of the record's latest version in ``responses``
    (``status, body``), NULL if the scan lacks it. A scan with any answer that is not 200 or not
    readable is refused. The found records are written before the join, so that Spark can split a
    record with very many versions.
    """
    added = added_columns(stage, mapping)
    pages = parse_landings(responses)
    if not pages.where(~F.col("usable")).isEmpty():
        raise ValueError("the scan has answers that cannot be used; the stage stays as it is")
    records = field_or_null(pages.select(F.explode("page.records").alias("record")), [KEY, VERSION])
    newest = records.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max_by("record", F.struct(parse_stage_ts(F.col(VERSION)), F.to_json("record"))).alias("record"))
    found = shape_records(newest, [(KEY, "found_id", None), *added])
    return stage.join(staged(found, "backfill"), F.col(KEY) == F.col("found_id"), "left").drop("found_id")


def purge_deleted(stage: DataFrame, source: DataFrame, table: str) -> DataFrame:
    """Write the stage history without the records whose latest source version is deleted.

    The cleaned history becomes the next version of the table in the folder ``table``; no file of
    that version holds an erased record. Earlier versions in the folder are not removed here.
    Returns per batch ``rows_before, rows_removed, ids_removed, rows_after``.
    """
    latest = latest_versions(source, ["IsDeleted", VERSION])
    gone = staged(latest.where("IsDeleted").select(F.col(KEY).alias("gone_id")), "deleted-ids")
    marked = stage.join(gone, F.col(KEY) == F.col("gone_id"), "left")
    lake.publish_version(marked.where("gone_id IS NULL").drop("gone_id"), table)
    return marked.groupBy("batch_id").agg(
        F.count("*").alias("rows_before"), F.count("gone_id").alias("rows_removed"),
        F.count_distinct("gone_id").alias("ids_removed"), F.count_if(F.col("gone_id").isNull()).alias("rows_after"))


def backfill_added_column_report(spark: SparkSession, root: str) -> DataFrame:
    """The account stage with the columns its mapping gained since it was written."""
    utc(spark)
    table = f"{work_dir(spark, 'backfill')}/account"
    responses = read(spark, root, "api_responses").where("object_name = 'account'")
    mapping = mapping_rows(read(spark, root, "ing_tbl_columns"), "account")
    lake.publish_version(backfill_columns(read(spark, root, "account_stage"), responses, mapping), table)
    return lake.read_current(spark, table).select(KEY, "batch_id", "LOAD_TS", "Region__c")


def purge_deleted_from_stage_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch before and after deleted accounts are erased from the account stage."""
    table = f"{work_dir(spark, 'purge')}/account"
    return purge_deleted(read(spark, root, "account_stage"), read(spark, root, "account_src"), table)


# ---------------------------------------------------------------- reference SQL (DuckDB)

BACKFILL_ADDED_COLUMN_SQL = """
WITH records AS (
  SELECT unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS r FROM api_responses WHERE object_name = 'account'
), newest AS (
  SELECT r->>'$.Id' AS Id, arg_max(coalesce(r->>'$.Region__c', chr(0)), strptime(r->>'$.SystemModstamp', '%Y-%m-%dT%H:%M:%S.%g%z')) AS region
  FROM records GROUP BY ALL
)
SELECT s.Id, batch_id, LOAD_TS, nullif(region, chr(0)) AS Region__c FROM account_stage s LEFT JOIN newest n ON s.Id = n.Id
"""

PURGE_DELETED_FROM_STAGE_SQL = """
WITH gone AS (SELECT Id AS gone_id FROM account_src GROUP BY Id HAVING arg_max(IsDeleted, SystemModstamp))
SELECT batch_id, count(*) AS rows_before, count(gone_id) AS rows_removed, count(DISTINCT gone_id) AS ids_removed,
       count(*) - count(gone_id) AS rows_after
FROM account_stage LEFT JOIN gone ON Id = gone_id GROUP BY batch_id
"""


def maintain_current_contacts_report(spark: SparkSession, root: str) -> DataFrame:
    """What six monthly runs change in the table of current contacts."""
    utc(spark)
    contacts, table = read(spark, root, "contact_src"), work_dir(spark, "current-contacts")
    report, before, rows_after = [], None, 0
    for run_no, month in enumerate(range(2, 8), 1):
        run_ts = datetime(2025, month, 1, tzinfo=timezone.utc)
        changed = select_window(contacts, "LastModifiedDate", before, run_ts, full=before is None)
        done = upsert_newest(changed, table, "Id", "SystemModstamp", "IsDeleted")
        rows_after += done.inserted - done.deleted
        report.append((run_no, done.inserted, done.updated, done.deleted, rows_after))
        before = run_ts
    return spark.createDataFrame(report, "run_no int, inserted bigint, updated bigint, deleted bigint, rows_after bigint")
