"""Lake folders: stage tables of Parquet files, one folder per batch, and the control tables.

Layout under a lake root:

- ``<root>/<trg_schema>/<trg_tbl_nm>/batch_id=<n>/``: one folder per batch of a stage table.
  A batch is written with dynamic partition overwrite, so writing batch ``n`` again replaces
  exactly its folder and leaves every other batch alone. That makes a retried write idempotent.
- ``<root>/control/<name>/``: the registry, column mapping and checkpoint log. The log is only
  ever appended to; the current checkpoint of an object is the instant of its highest batch id.

Stage tables are read with the schema derived from the column mapping, so an empty table (a
folder without data files) reads as zero rows of the right shape.
"""

from __future__ import annotations

import os
import re
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lakesync.functions.time import as_utc

_SAFE = re.compile(r"[A-Za-z0-9_]{1,255}")

CHECKPOINT_SCHEMA = StructType([
    StructField("trg_tbl_nm", StringType(), False),
    StructField("last_fetch_ts", TimestampType(), True),
    StructField("batch_id", LongType(), True),
])


def safe_name(name: str) -> str:
    """A name that may become part of a path: letters, digits and underscores only."""
    if name is None or not _SAFE.fullmatch(name):
        raise ValueError(f"unsafe identifier: {name!r}")
    return name


def table_path(root: str, schema: str, table: str) -> str:
    """Folder of the stage table ``schema.table`` under a lake root."""
    return os.path.join(root, safe_name(schema), safe_name(table))


def control_path(root: str, name: str) -> str:
    """Folder of a control table under a lake root."""
    return os.path.join(root, "control", safe_name(name))


def write_batch(batch: DataFrame, path: str) -> int:
    """Write one or more batches (column ``batch_id``) into their folders; returns rows written.

    Only the folders of the batch ids present are replaced. The row count is observed while
    writing, so the batch is computed once.
    """
    obs = Observation()
    observed = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    return int(obs.get["rows"])


def read_stage(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stage table with its declared schema; a missing or empty folder gives no rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def create_empty(spark: SparkSession, path: str, schema: StructType) -> None:
    """Replace whatever is at ``path`` with an empty stage table of ``schema``.

    A file without rows in the folder of batch 0 keeps the schema, so that any reader finds it.
    """
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    empty.drop("batch_id").write.parquet(os.path.join(path, "batch_id=0"))


def append_checkpoint(spark: SparkSession, log_path: str, object_name: str, fetch_ts: datetime | None,
                      batch_id: int) -> None:
    """Append one commit row (object, instant, batch id) to the checkpoint log."""
    row = (object_name, as_utc(fetch_ts) if fetch_ts else None, int(batch_id))
    spark.createDataFrame([row], CHECKPOINT_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The checkpoint log; empty when nothing was ever committed."""
    return read_stage(spark, log_path, CHECKPOINT_SCHEMA)


def write_control(df: DataFrame, path: str) -> None:
    """Write a control table in full."""
    df.coalesce(1).write.mode("overwrite").parquet(path)


def write_by_day(df: DataFrame, path: str, ts_col: str, key: str = "lmd_day") -> None:
    """Write a table laid out in folders by the UTC date of ``ts_col`` (NULL dates in one folder).

    Rows are first brought together by day, so that small days get one file; a day with many rows
    is split over several tasks by its size.
    """
    dated = df.withColumn(key, F.to_date(F.col(f"`{ts_col}`")))
    dated.hint("rebalance", key).write.mode("overwrite").partitionBy(key).parquet(path)


def version_path(root: str, version: int) -> str:
    """Folder of one version of a table."""
    return os.path.join(root, f"version={version:08d}")


def publish_version(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version of a table and return its folder.

    With ``partition_by``, rows of one value come together in one folder, large ones in several files.

    The previous version stays untouched while the new one is written, so a table may be rebuilt
    from itself. A version counts once it is complete: what an interrupted write left behind is
    neither read nor written to again.
    """
    spark = df.sparkSession
    version = max((number for number, _ in _versions(spark, root)), default=0) + 1
    path = version_path(root, version)
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all fully written versions under ``root``, oldest first."""
    return [version_path(root, number) for number, complete in sorted(_versions(spark, root)) if complete]


def current_version(spark: SparkSession, root: str) -> int:
    """Highest fully written version of a table under ``root``; 0 when there is none."""
    return max((number for number, complete in _versions(spark, root) if complete), default=0)


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """Number of every version folder under ``root``, and whether its write was completed."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    found = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("version="):
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name.split("=", 1)[1]), done))
    return found


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest fully written version of a table."""
    version = current_version(spark, root)
    if version == 0:
        raise FileNotFoundError(f"no version written under {root}")
    return spark.read.parquet(version_path(root, version))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)
