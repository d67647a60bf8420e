"""Neighbouring versions of a record, without putting all of one record's versions in one task.

A window partitioned by record id sends every version of an id to one task, so an id with a
large share of all versions stalls the job. Here the rows are range-partitioned on (id, order)
instead: a heavy id spreads over many consecutive ranges of similar size. Within a range the
neighbour comes from a window over the range; the first (or last) row of a range takes its
neighbour from the edge row of the nearest non-empty range before (or after) it. The edge
table has one row per range, and Spark broadcasts it if it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.session import cut_lineage

NEIGHBOUR = "_neighbour"
ROWS_PER_RANGE = 1_000_000


def with_neighbour(df: DataFrame, key: str, order: str, direction: str = "previous",
                   ranges: int | None = None) -> DataFrame:
    """``df`` plus ``_neighbour``: the previous (or next) row of the same ``key`` in ``order``
    as a struct of all of ``df``'s columns, NULL at either end of a key's sequence.

    (``key``, ``order``) should identify a row; ties are ordered arbitrarily.
    """
    if direction not in ("previous", "next"):
        raise ValueError(f"direction must be 'previous' or 'next', not {direction!r}")
    before = direction == "previous"
    spark = df.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_RANGE)
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`").alias(c) for c in cols])
    sort_key = F.struct(F.col(f"`{key}`"), F.col(f"`{order}`"))
    # The range id must stay fixed between its two uses below, so the layout is written once.
    ranged = cut_lineage(df.repartitionByRange(n, F.col(f"`{key}`"), F.col(f"`{order}`"))
                         .withColumn("_range", F.spark_partition_id()))
    shift = F.lag if before else F.lead
    inside = shift(row).over(Window.partitionBy("_range").orderBy(F.col(f"`{key}`"), F.col(f"`{order}`")))
    edge_of = F.max_by(row, sort_key) if before else F.min_by(row, sort_key)
    edges = ranged.groupBy("_range").agg(edge_of.alias("_edge"))
    # At most one row per range: ordering it in a single task is bounded work.
    across = edges.select("_range", shift("_edge").over(Window.orderBy("_range")).alias("_across"))
    joined = ranged.select(*[F.col(f"`{c}`") for c in cols], "_range", inside.alias("_inside")).join(
        across, "_range", "left")
    candidate = F.coalesce(F.col("_inside"), F.col("_across"))
    same_key = candidate[key] == F.col(f"`{key}`")
    return joined.select(*[F.col(f"`{c}`") for c in cols], F.when(same_key, candidate).alias(NEIGHBOUR))
