"""Care for the batches of a stage: merged into large files, taken back after a faulty run, completed.

None of these jobs deletes or changes a file that readers may be using. Each writes new files, which count
once they are complete, so an interrupted job is simply run again. Run one job at a time on a stage.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.functions.time import NEVER_LOADED, ts_lit
from lakesync.operators.control import current_checkpoint
from lakesync.operators.history import KEY, VERSION, committed_stage
from lakesync.operators.transforms import Mapping, load_full, select_window, stage_batch, stage_values
from lakesync.plans.replication import CommitResult, commit_batch, from_micros
from lakesync.session import staged
from lakesync.sinks import lake

MERGED = "_merged"  # inside the stage's folder; readers of the batch folders pass over it


def read_batches(spark: SparkSession, path: str, log: DataFrame, object_name: str) -> DataFrame:
    """The committed rows of a stage, from merged files where there are some, else from batch folders."""
    merged = _merged(spark, path)
    rows = _later_batches(spark, path, merged)
    return committed_stage(merged.unionByName(rows) if merged else rows, log, object_name)


def compact_batches(spark: SparkSession, path: str, log: DataFrame, object_name: str) -> int:
    """Merge the committed batches written since the last call into few large files; returns how many there were.

    Only these batches are read, so the cost follows the new data and not the history. Merged files keep
    the batch id of each row and lie in order of it, so a filter on batches skips most of a file. Batches
    without a checkpoint row are left out and, if older than the merged ones, never read again. A single
    new batch stays as it is. Later runs write their batch folders as before.
    """
    rows = committed_stage(_later_batches(spark, path, _merged(spark, path)), log, object_name)
    batches = rows.select("batch_id").distinct().count()
    if batches < 2:
        return 0
    lake.publish_version(rows.hint("rebalance").sortWithinPartitions("batch_id"), os.path.join(path, MERGED))
    return batches


def _merged(spark: SparkSession, path: str) -> DataFrame | None:
    done = lake.complete_versions(spark, os.path.join(path, MERGED))
    return spark.read.parquet(*done) if done else None


def _later_batches(spark: SparkSession, path: str, merged: DataFrame | None) -> DataFrame:
    """Rows of the batch folders after the last merged batch; the folders up to it may be gone."""
    if merged is None:
        return spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    last = merged.agg(F.max("batch_id")).first()[0]
    return spark.read.schema(merged.schema).parquet(path).where(F.col("batch_id") > F.lit(last))


def undo_batches(stage: DataFrame, log: DataFrame, object_name: str, last_good: int, stage_table: str, log_table: str) -> None:
    """Write the checkpoint log and then the stage without the object's batches after ``last_good``.

    Both become the next version of their table. The log comes first: from then on readers pass over the
    undone batches, even if the job stops before the stage is written.
    """
    undone = (F.col("trg_tbl_nm") == F.lit(object_name)) & (F.col("batch_id") > last_good)
    lake.publish_version(log.where(~F.coalesce(undone, F.lit(False))).coalesce(1), log_table)
    lake.publish_version(stage.where(F.col("batch_id") <= last_good), stage_table, "batch_id")


def load_next_batch(source: DataFrame, mapping: Mapping, incr_col: str, object_name: str, run_ts: datetime,
                    stage_path: str, log_path: str) -> CommitResult:
    """Load what changed since the object's checkpoint as its next batch, then record the new checkpoint."""
    checkpoint, last = _checkpoint(source.sparkSession, log_path, object_name)
    rows = select_window(source, incr_col, checkpoint, run_ts, full=checkpoint is None or checkpoint <= NEVER_LOADED)
    return commit_batch(stage_batch(rows, mapping, run_ts, last + 1), stage_path, log_path, object_name, run_ts, last + 1, checkpoint)


def _checkpoint(spark: SparkSession, log_path: str, object_name: str) -> tuple[datetime | None, int]:
    """Instant and number of the object's last committed batch; ``(None, 0)`` before the first."""
    current = current_checkpoint(lake.read_log(spark, log_path)).where(F.col("trg_tbl_nm") == F.lit(object_name))
    found = current.select(F.unix_micros("checkpoint"), "last_batch_id").first()
    return (from_micros(found[0]), found[1] or 0) if found else (None, 0)


def missing_rows(source: DataFrame, stage: DataFrame, mapping: Mapping) -> DataFrame:
    """Source rows that the stage lacks, each as often as it lacks them.

    Record versions are compared by id and system time, in the form in which the stage holds them. Both
    sides are counted first, so whole rows move only for versions with a gap.
    """
    key = [column for column in mapping if column[0] in (KEY, VERSION)]
    names, values = [target for _, target, _ in key], stage_values(source, key)
    counted = source.select(*values, F.lit(1).alias("_source"), F.lit(0).alias("_stage")).unionByName(
        stage.select(*names, F.lit(0).alias("_source"), F.lit(1).alias("_stage")))
    counts = counted.groupBy(*names).agg(F.sum("_source").alias("_source"), F.sum("_stage").alias("held"))
    gaps = staged(counts.where("_source > held").select(F.struct(*names).alias("gap"), "held"), "gaps")
    rows = source.select(F.struct("*").alias("row"), F.struct(*values).alias("version"))
    nth = F.row_number().over(Window.partitionBy("gap").orderBy("gap"))
    return rows.join(gaps, F.col("version") == F.col("gap")).withColumn("nth", nth).where("nth > held").select("row.*")


def catch_up(source: DataFrame, mapping: Mapping, incr_col: str, object_name: str, run_ts: datetime,
             stage_path: str, log_path: str) -> DataFrame:
    """Append the source rows that earlier runs should have loaded but did not see, as one more batch.

    Such rows became visible after the run whose time window holds them. Returns them with ``missed_by``,
    the batch of that run. The new batch is recorded with the checkpoint in force, so the next run starts
    where it would have started. Without a gap, nothing is written.
    """
    spark = source.sparkSession
    checkpoint, last = _checkpoint(spark, log_path, object_name)
    if checkpoint is None:
        return source.limit(0).withColumn("missed_by", F.lit(None).cast("int"))
    log = lake.read_log(spark, log_path)
    missed_by = _run_of(log, object_name, F.col(f"`{incr_col}`"))
    stage = committed_stage(spark.read.parquet(stage_path), log, object_name)
    missed = staged(missing_rows(load_full(source, incr_col, checkpoint), stage, mapping).withColumn("missed_by", missed_by), "missed")
    commit_batch(stage_batch(missed, mapping, run_ts, last + 1), stage_path, log_path, object_name, checkpoint, last + 1, checkpoint)
    return missed


def _run_of(log: DataFrame, object_name: str, changed: Column) -> Column:
    """The batch whose window holds a time of change: the first with a checkpoint at or after it.

    The log has one row for each run of the object, few enough to become part of the expression.
    """
    runs = log.where((F.col("trg_tbl_nm") == F.lit(object_name)) & F.col("last_fetch_ts").isNotNull()).select(
        "batch_id", F.unix_micros("last_fetch_ts").alias("until")).orderBy("until", "batch_id").collect()
    until = F.array(*[ts_lit(from_micros(run["until"])) for run in runs])
    earlier = F.size(F.filter(until, lambda end: end < changed))
    return F.get(F.array(*[F.lit(run["batch_id"]) for run in runs]), earlier).cast("int")
