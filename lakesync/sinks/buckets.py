"""Tables of current records in hash buckets, of which an update rewrites only those it changes.

Layout under the root of a table:

- ``data/<write>/bucket=<n>/``: the rows of a bucket, as one write left them;
- ``state/version=<n>/``: for every bucket, the write that has its current rows (none: no rows).

An update writes new folders for the buckets it changes and then a new version of the state, which
is what makes it visible: readers see the table before or after it. What an interrupted update wrote
is never read. The newest version of a deleted record stays in the table, marked as deleted, so that
an older version that arrives later can't bring the record back.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.session import staged
from lakesync.sinks import lake


@dataclass(frozen=True)
class Changes:
    """Records that an update brought into the table of live records, replaced there, or took out of it."""
    inserted: int
    updated: int
    deleted: int


def current_writes(spark: SparkSession, table: str) -> dict[int, str | None]:
    """For each bucket, the write that has its current rows; empty before the first write."""
    if lake.current_version(spark, f"{table}/state") == 0:
        return {}
    return {r["bucket"]: r["write"] for r in lake.read_current(spark, f"{table}/state").collect()}


def read_buckets(spark: SparkSession, table: str, writes: dict[int, str | None], schema: StructType) -> DataFrame:
    """The rows of the given buckets."""
    folders = [f"{table}/data/{write}/bucket={bucket}" for bucket, write in writes.items() if write]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_newest(rows: DataFrame, table: str, key: str, order: str, deleted: str, buckets: int = 32) -> Changes:
    """Bring the newest version of every record in ``rows`` into a table.

    ``order`` tells which of two versions is newer; equal ones are copies. ``deleted`` marks a version
    as the deletion of its record. Rows without a key or an order are ignored. The number of buckets
    is fixed by the first write; choose it so that a bucket suits one task.
    """
    spark = rows.sparkSession
    writes = current_writes(spark, table) or dict.fromkeys(range(buckets))
    number = F.pmod(F.xxhash64(key), F.lit(len(writes))).cast("int")
    rows = staged(rows.where(F.col(key).isNotNull() & F.col(order).isNotNull()), "incoming")
    concerned = {r["bucket"]: writes[r["bucket"]] for r in rows.select(number.alias("bucket")).distinct().collect()}

    # What changes is found from keys and versions alone; whole rows move only once, into their bucket.
    gone = F.coalesce(deleted, F.lit(False))
    new = rows.groupBy(key).agg(F.max(order).alias("new_order"), F.max_by(gone, order).alias("new_gone"))
    old = read_buckets(spark, table, concerned, rows.schema).select(key, F.col(order).alias("old_order"), gone.alias("old_gone"))
    changes = new.join(old, key, "left").where("old_order IS NULL OR new_order > old_order")
    was, is_now = F.coalesce(~F.col("old_gone"), F.lit(False)), ~F.col("new_gone")
    counts = changes.groupBy(number.alias("bucket")).agg(F.count_if(~was & is_now), F.count_if(was & is_now), F.count_if(was & ~is_now)).collect()
    touched = [bucket for bucket, *_ in counts]
    if touched:
        write = uuid4().hex
        versions = read_buckets(spark, table, {b: writes[b] for b in touched}, rows.schema).unionByName(rows.where(number.isin(touched)))
        after = versions.withColumn("bucket", number).repartitionById(len(writes), "bucket").groupBy("bucket", key).agg(
            F.max_by(F.struct(*rows.columns), order).alias("newest")).select("newest.*", "bucket")
        after.write.partitionBy("bucket").parquet(f"{table}/data/{write}")
        state = writes | dict.fromkeys(touched, write)
        lake.publish_version(spark.createDataFrame(list(state.items()), "bucket int, write string").coalesce(1), f"{table}/state")
    return Changes(*(sum(r[i] for r in counts) for i in (1, 2, 3)))


def live_records(spark: SparkSession, table: str, schema: StructType, deleted: str) -> DataFrame:
    """Current records of a table that are not deleted."""
    return read_buckets(spark, table, current_writes(spark, table), schema).where(~F.coalesce(deleted, F.lit(False)))
