"""Exact duplicates through an extendible-hash index of all texts, kept as shared files."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.common import read_table
from lakesync.session import staged


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = 100_000
) -> DataFrame:
    """Group equal texts; one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when all their bytes are; null counts as empty. The largest id of a group
    stays. Of repeated rows with that same id, all are marked as kept. A null id stays only in a
    group where all ids are null.

    The 64-bit hash of a text is its key, and the directory of an extendible-hash index leads from
    a key to its bucket. In each bucket, texts with one key are chained: their bytes are compared,
    and each different text gets an entry of its own, which names the document that stays. Copies
    are merged before they are moved, so a text that makes up a third of the corpus costs one row
    per task. Every document then looks up its entry.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    names = staged(keyed.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-names")
    directory = build_directory(names.select("key").distinct(), bucket_keys)
    index = build_index(keyed, directory)
    return (
        find_bucket(names, directory)
        .join(index, ["bucket", "key", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def build_directory(keys: DataFrame, bucket_keys: int) -> DataFrame:
    """The directory ``(slot, slot_bits, bucket, depth)`` of buckets with at most ``bucket_keys`` keys.

    A bucket of depth d holds the keys that share their leading d bits. While some bucket is too
    full, the directory doubles: these buckets are split by the next bit, and the others stay, with
    several slots that lead to them. Only keys of split buckets are read again. The first size is
    that of evenly filled buckets, so few rounds follow, and there are a few slots for each
    ``bucket_keys`` keys.
    """
    rest = staged(keys, "keys")
    bits = max(0, math.floor(math.log2(max(1, rest.count()) / bucket_keys)))
    settled = []
    while True:
        sizes = staged(rest.groupBy(_leading(bits).alias("prefix")).agg(F.count("*").alias("keys")), "buckets")
        full = F.col("keys") > bucket_keys
        settled.append(sizes.where(~full).select("prefix", F.lit(bits).alias("depth")))
        overfull = sizes.where(full).select("prefix")
        if overfull.isEmpty():
            break
        rest = rest.join(F.broadcast(overfull), _leading(bits) == F.col("prefix"), "left_semi")
        bits += 1
    buckets = reduce(DataFrame.union, settled)
    first = F.expr(f"shiftleft(prefix, {bits} - depth)")
    last = F.expr(f"shiftleft(prefix + 1, {bits} - depth) - 1")
    slots = buckets.select(F.explode(F.sequence(first, last)).alias("slot"), F.lit(bits).alias("slot_bits"), first.alias("bucket"), "depth")
    return staged(slots, "directory")


def find_bucket(keyed: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``bucket`` of each row's ``key``. The directory is small enough for every task."""
    bits = directory.first()
    slots = directory.select("slot", "bucket")
    return keyed.join(F.broadcast(slots), _leading(bits["slot_bits"] if bits else 0) == F.col("slot")).drop("slot")


def build_index(keyed: DataFrame, directory: DataFrame) -> DataFrame:
    """Compare the texts ``(doc_id, key, text)`` within each bucket and write an entry for each different one.

    Each file of the index holds a range of keys.
    """
    chains = find_bucket(keyed, directory).groupBy("bucket", "key", "text")
    entries = chains.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = staged(entries.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "text-entries")
    return staged(entries.repartitionByRange("bucket", "key"), "text-index")


def _leading(bits: int) -> Column:
    """The leading bits of the key as a number; shifted twice, as a shift by 64 leaves a number unchanged."""
    return F.shiftrightunsigned(F.shiftrightunsigned("key", 63 - bits), 1)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of equal texts, with all its columns.

    Of rows that repeat the id and the text of the kept document, one stays.
    """

    def named(doc_id: str, digest: Column) -> Column:
        return F.concat_ws(":", digest, F.col(doc_id).cast("string")).alias("name")

    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = docs.select(F.struct("*").alias("row"), named(id_col, digest))
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(named("doc_id", F.col("text_sha256")))
    # Joined and numbered by the same name, so texts move once.
    nth = F.row_number().over(Window.partitionBy("name").orderBy("name"))
    return rows.join(kept.hint("merge"), "name", "left_semi").withColumn("nth", nth).where("nth = 1").select("row.*")


def exact_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))


# The same groups for a single-node engine.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
