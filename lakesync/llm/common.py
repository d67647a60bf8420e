"""Shared pieces of the corpus jobs: tables, words, exact running totals, linked groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.session import staged

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def running_total(rows: DataFrame, key: str, order: list[Column], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same ``key``.

    ``value`` must be a whole number and ``key`` never null. Rows are range-sorted, summed inside
    each range and shifted by the totals of the ranges before it, so one key that holds most rows
    still spreads over many tasks. Whole numbers make the result independent of the ranges.
    """
    ranged = staged(
        rows.repartitionByRange(F.col(key), *order).withColumn("part", F.spark_partition_id()), "ranges"
    )
    earlier = Window.partitionBy("part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part", key).agg(F.sum(value).alias("part_sum"))
    ranges_before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("part", key, F.coalesce(F.sum("part_sum").over(ranges_before), F.lit(0)).alias("shift"))
    within = ranged.withColumn("within", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return (
        within.join(shifts, ["part", key])
        .withColumn("before", F.col("within") + F.col("shift"))
        .drop("part", "within", "shift")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected groups of a link table ``(a, b)``: one row ``(node, root)`` per linked node.

    ``root`` is the smallest node of the group. Every round hangs the neighbours of each node on
    the smallest among them (first the larger ones, then the smaller ones), until all members of
    a group hang on its smallest node. Rounds grow with the logarithm of the group size.
    """
    edges = staged(_downward(links), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = staged(_downward(large), "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = staged(_downward(small.union(low.select("a", F.col("low").alias("b")))), "links")
        if _digest(after) == _digest(edges):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                after.select("b", F.col("b").alias("root")).distinct()
            )
        edges = after


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end; links to itself are dropped."""
    return (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """Order-free summary of a link table, to tell whether a round changed it."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
