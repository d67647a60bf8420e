"""Replication runs: per registered object, read the changed rows, stage them, commit the batch.

The control tables are read from a lake root (see :mod:`lakesync.sinks.lake`) and hold a few
rows per object, so the per-object loop runs on the driver while every object's rows flow
through one lazy plan per object: scan, time filter, projection, write. Business rows never
reach the driver.

Commit protocol for one batch of one object:

1. write the batch folder ``batch_id=<n>`` (replacing any leftover of a failed attempt);
2. only if that write succeeded and wrote rows, append the checkpoint row (object, run_ts, n).

Readers keep batches up to the object's last committed id, so a crash between 1 and 2 leaves
an orphan folder that readers ignore and the next run with the same id replaces.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakesync.functions.time import NEVER_LOADED, as_utc
from lakesync.functions.types import spark_type
from lakesync.operators.checks import check_constraints
from lakesync.operators.control import (
    CONTROL_DEFAULTS,
    apply_defaults,
    current_checkpoint,
    find_unmapped,
    mapping_rows,
)
from lakesync.operators.transforms import Mapping, select_window, stage_batch
from lakesync.sinks import lake
from lakesync.session import utc

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

REPORT_SCHEMA = StructType([
    StructField("src_tbl_nm", StringType()),
    StructField("mode", StringType()),
    StructField("rows_loaded", LongType()),
    StructField("status", StringType()),
    StructField("checkpoint_after", TimestampType()),
    StructField("new_batch_id", LongType()),
])

log = logging.getLogger(__name__)


@dataclass
class CommitResult:
    rows_written: int
    committed: bool
    checkpoint_after: datetime | None
    batch_id: int | None


def stage_schema(mapping: Mapping) -> StructType:
    """Stage table schema derived from the mapping: targets with declared types, LOAD_TS, batch_id."""
    ddl = ", ".join(f"`{trg}` {spark_type(declared)}" for _, trg, declared in mapping)
    return StructType.fromDDL(f"{ddl}, LOAD_TS timestamp_ntz, batch_id bigint")


def text_mapping(columns: list[str]) -> Mapping:
    """Identity mapping that stages every listed column as text under its own name."""
    return [(c, c, "TEXT") for c in columns]


def commit_batch(staged: DataFrame, stage_path: str, log_path: str, object_name: str,
                 run_ts: datetime, batch_id: int, previous: datetime | None) -> CommitResult:
    """Write one staged batch, then record its checkpoint if it wrote rows.

    ``staged`` carries ``batch_id`` = ``batch_id``. An empty batch writes no folder and no
    checkpoint row, leaving ``previous`` in force. A failed write raises before the log is touched.
    """
    spark = staged.sparkSession
    rows = lake.write_batch(staged, stage_path)
    if rows == 0:
        return CommitResult(0, False, previous, None)
    lake.append_checkpoint(spark, log_path, object_name, run_ts, batch_id)
    return CommitResult(rows, True, as_utc(run_ts), batch_id)


@dataclass
class ObjectPlan:
    """What one run does for one registered object."""
    src_tbl_nm: str
    enabled: bool
    trg_schema: str
    trg_tbl_nm: str
    incr_col: str | None
    checkpoint: datetime | None
    last_batch_id: int | None

    @property
    def full(self) -> bool:
        return (self.incr_col is None or self.checkpoint is None
                or as_utc(self.checkpoint) <= NEVER_LOADED)

    @property
    def next_batch_id(self) -> int:
        return (self.last_batch_id or 0) + 1


def plan_objects(tables: DataFrame, log: DataFrame) -> list[ObjectPlan]:
    """One plan per registry row, with the object's current checkpoint (names match exactly)."""
    cur = current_checkpoint(log)
    # Instants travel as microseconds since the epoch: year-1 values do not survive Python's
    # local-time conversion of collected timestamps.
    rows = tables.join(cur, tables["src_tbl_nm"] == cur["trg_tbl_nm"], "left").select(
        tables["src_tbl_nm"], tables["isenabled"], tables["trg_schema"], tables["trg_tbl_nm"].alias("target"),
        tables["incr_col"], F.unix_micros("checkpoint").alias("checkpoint_us"), "last_batch_id",
    ).orderBy("src_tbl_nm").collect()
    return [ObjectPlan(r["src_tbl_nm"], bool(r["isenabled"]), r["trg_schema"], r["target"], r["incr_col"],
                       from_micros(r["checkpoint_us"]), r["last_batch_id"]) for r in rows]


def from_micros(us: int | None) -> datetime | None:
    """An aware UTC datetime from microseconds since the epoch."""
    return None if us is None else EPOCH + timedelta(microseconds=us)


def install_control(root: str, tables: DataFrame, columns: DataFrame, checkpoints: DataFrame) -> None:
    """Copy existing control tables, as they are, under a lake root."""
    lake.write_control(tables, lake.control_path(root, "ing_tbl_list"))
    lake.write_control(columns, lake.control_path(root, "ing_tbl_columns"))
    lake.write_control(checkpoints.select("trg_tbl_nm", "last_fetch_ts", F.col("batch_id").cast("bigint")),
                       lake.control_path(root, "ing_tbl_checkpoint"))


def replicate(spark: SparkSession, root: str, sources: dict[str, DataFrame | Callable[[ObjectPlan], DataFrame]], run_ts: datetime,
              only: set[str] | None = None, mappings: dict[str, Mapping] | None = None) -> DataFrame:
    """One replication run over the control tables under the lake ``root``.

    ``sources`` maps an object name to its source DataFrame, or to a function that reads the changed
    rows for the object's plan, such as a scan of the query service from its checkpoint on. An
    enabled object without a source has no rows this run. ``mappings`` may give an object's column mapping directly instead of the
    mapping table. Returns one report row per registered object (or per object in ``only``).
    Refuses the whole run, before any write, if an enabled object has no mapping row. A failed
    object is reported as 'failed' and keeps its checkpoint; the others go on.
    """
    utc(spark)
    tables = spark.read.parquet(lake.control_path(root, "ing_tbl_list"))
    columns = spark.read.parquet(lake.control_path(root, "ing_tbl_columns"))
    log_path = lake.control_path(root, "ing_tbl_checkpoint")
    unmapped = [r["src_tbl_nm"] for r in find_unmapped(tables, columns).collect()]
    if unmapped:
        raise ValueError(f"enabled objects without a column mapping: {sorted(unmapped)}")
    report = []
    for plan in plan_objects(tables, lake.read_log(spark, log_path)):
        if only is not None and plan.src_tbl_nm not in only:
            continue
        if not plan.enabled:
            report.append((plan.src_tbl_nm, "skipped", 0, "skipped", plan.checkpoint, None))
            continue
        mode = "full" if plan.full else "incremental"
        source = sources.get(plan.src_tbl_nm)
        if source is None:
            report.append((plan.src_tbl_nm, mode, 0, "empty", plan.checkpoint, None))
            continue
        try:
            mapping = (mappings or {}).get(plan.src_tbl_nm) or mapping_rows(columns, plan.src_tbl_nm)
            rows = source(plan) if callable(source) else select_window(
                source, plan.incr_col, plan.checkpoint, run_ts, plan.full)
            staged = stage_batch(rows, mapping, run_ts, plan.next_batch_id)
            target = lake.table_path(root, plan.trg_schema, plan.trg_tbl_nm)
            result = commit_batch(staged, target, log_path, plan.src_tbl_nm, run_ts, plan.next_batch_id,
                                  plan.checkpoint)
        except Exception:  # a failed object keeps its checkpoint; the run goes on with the others
            log.exception("replication of %s failed; its checkpoint stays at %s", plan.src_tbl_nm, plan.checkpoint)
            report.append((plan.src_tbl_nm, mode, 0, "failed", plan.checkpoint, None))
            continue
        status = "loaded" if result.committed else "empty"
        report.append((plan.src_tbl_nm, mode, result.rows_written, status, result.checkpoint_after, result.batch_id))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def provision(spark: SparkSession, root: str, tables: DataFrame, columns: DataFrame,
              checkpoints: DataFrame) -> DataFrame:
    """Validate incoming control rows, fill omitted columns with their defaults, and write the
    control tables under ``root`` only if no rule is violated. Returns the violations."""
    tables = apply_defaults(tables, CONTROL_DEFAULTS["ing_tbl_list"])
    columns = apply_defaults(columns, CONTROL_DEFAULTS["ing_tbl_columns"])
    checkpoints = apply_defaults(checkpoints, CONTROL_DEFAULTS["ing_tbl_checkpoint"])
    violations = control_violations(tables, columns, checkpoints)
    if violations.limit(1).count() == 0:
        install_control(root, tables, columns, checkpoints)
    return violations


# Key, not-null and length rules of the three control tables.
CONTROL_RULES = {
    "ing_tbl_list": (["src_tbl_nm"], ["src_tbl_nm", "trg_schema", "trg_tbl_nm"],
                     {"src_tbl_nm": 255, "trg_schema": 255, "trg_tbl_nm": 255, "incr_col": 255}),
    "ing_tbl_columns": (["src_tbl_nm", "src_tbl_col"], ["src_tbl_nm", "src_tbl_col"],
                        {"src_tbl_nm": 255, "src_tbl_col": 255, "trg_tbl_nm": 255, "trg_tbl_col": 255,
                         "trg_col_type": 50}),
    "ing_tbl_checkpoint": (["trg_tbl_nm", "batch_id"], ["trg_tbl_nm", "batch_id"], {"trg_tbl_nm": 255}),
}


def control_violations(tables: DataFrame, columns: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """All rule violations of the three control tables, one row each."""
    out = None
    for name, df in (("ing_tbl_list", tables), ("ing_tbl_columns", columns), ("ing_tbl_checkpoint", checkpoints)):
        key, not_null, max_len = CONTROL_RULES[name]
        v = check_constraints(df, key, not_null, max_len)
        key_value = F.when(F.col("rule") == "key", F.concat_ws("|", *[F.col(k).cast("string") for k in key]))
        v = v.select(F.lit(name).alias("table_name"), "rule", "column_name", key_value.alias("key_value"),
                     F.col("n").cast("bigint").alias("n"))
        out = v if out is None else out.unionByName(v)
    return out


def reset_stage(spark: SparkSession, root: str, object_name: str) -> DataFrame:
    """Recreate an object's stage table empty, with the schema derived from its mapping, and
    append the "never loaded" checkpoint so the next run is full. Returns one summary row."""
    utc(spark)
    tables = spark.read.parquet(lake.control_path(root, "ing_tbl_list"))
    columns = spark.read.parquet(lake.control_path(root, "ing_tbl_columns"))
    log_path = lake.control_path(root, "ing_tbl_checkpoint")
    reg = tables.where(F.col("src_tbl_nm") == F.lit(object_name)).first()
    if reg is None:
        raise ValueError(f"object not registered: {object_name}")
    schema = stage_schema(mapping_rows(columns, object_name))
    path = lake.table_path(root, reg["trg_schema"], reg["trg_tbl_nm"])
    lake.create_empty(spark, path, schema)
    last = lake.read_log(spark, log_path).where(F.col("trg_tbl_nm") == F.lit(object_name)).agg(
        F.max("batch_id").alias("b")).first()["b"]
    lake.append_checkpoint(spark, log_path, object_name, NEVER_LOADED, (last or 0) + 1)
    stage = spark.read.parquet(path)
    plan = [p for p in plan_objects(tables, lake.read_log(spark, log_path)) if p.src_tbl_nm == object_name][0]
    row = (object_name, f"{reg['trg_schema']}.{reg['trg_tbl_nm']}", stage.count(), len(stage.columns),
           plan.checkpoint, "full" if plan.full else "incremental")
    schema_out = StructType([
        StructField("src_tbl_nm", StringType()), StructField("target", StringType()),
        StructField("rows_after", LongType()), StructField("columns_after", IntegerType()),
        StructField("checkpoint_after", TimestampType()), StructField("next_mode", StringType()),
    ])
    return spark.createDataFrame([row], schema_out)


def committed(stage: DataFrame, log: DataFrame, object_name: str) -> DataFrame:
    """Stage rows a reader may see: batches up to the object's last committed id."""
    last = log.where(F.col("trg_tbl_nm") == F.lit(object_name)).agg(F.max("batch_id").alias("last"))
    return stage.join(last, stage["batch_id"] <= last["last"], "left_semi")

