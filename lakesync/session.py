"""Session settings shared by every job.

All instants are evaluated in UTC, and jobs that cut lineage or keep stream progress need a
shared folder: the one the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC evaluation, adaptive re-planning with skew splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # checkpoint files go when no longer used
}


def builder(master: str | None = None, app_name: str = "lakesync") -> SparkSession.Builder:
    """A session builder with the job settings and no web UI."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    return b


def utc(spark: SparkSession) -> SparkSession:
    """Evaluate every instant of this session in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    fresh temporary folder of its own; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lakesync-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run's written tables."""
    base = shared_dir(spark)
    path = os.path.join(base, "lakesync-work", f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and continue from that copy.

    Later stages read the written files, so a lost executor costs only its running tasks. The
    folder is removed when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lakesync-work/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run in this block remove their shuffle files as soon as they end.

    Otherwise these stay on disk until the driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    The rows are cached while the checkpoint is written, so the plan runs once rather than once
    for the action and once more for the write.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
