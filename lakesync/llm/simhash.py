"""Near duplicates by SimHash fingerprints, matched exactly in vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.common import components, read_table
from lakesync.session import staged

# For each byte value, its eight bits.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 majority bits over the hashes of all word shingles of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in spans], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    seen = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    majority = 2 * (seen @ _BITS).ravel() > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, code)`` of every document, the code as a signed 64-bit number."""

    @F.pandas_udf("long")
    def code(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in part], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), code(F.col(text_col)).alias("code"))


def similar_codes(codes: DataFrame, max_bits: int, blocks: int | None = None, levels: int = 8) -> DataFrame:
    """All pairs ``(a, b)``, ``a < b``, of distinct codes that differ in at most ``max_bits`` bits.

    The 64 bits are cut into ``blocks`` (``max_bits + 1`` unless given), each with a tree of its
    own. Two codes within reach differ in at most ``max_bits // blocks`` bits of at least one
    block, so a tree is searched with that small radius. On each level of a tree, codes are split
    by their Hamming distance to that level's vantage point. By the triangle inequality only
    branches whose distance is off by at most the radius can hold a match; codes near a boundary
    are therefore also sent to the neighbouring branches. With radius 0 no code is sent twice.
    Each leaf is a shard of the join, in which the full distance is compared.
    """
    blocks = blocks or max_bits + 1
    radius = max_bits // blocks
    ends = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(ends, ends[1:])]
    homes = codes.select("code", F.explode(F.array(*(_path(b, m, levels) for b, m in enumerate(masks)))).alias("leaf"))
    visits = homes
    for level in range(levels if radius else 0):
        branches = F.array(*(F.col("leaf") + (d << (7 * level)) for d in range(-radius, radius + 1)))
        visits = visits.select("code", F.explode(branches).alias("leaf"))
    near = F.bit_count(F.col("x.code").bitwiseXOR(F.col("y.code"))) <= max_bits
    pairs = visits.alias("x").join(
        homes.alias("y"), (F.col("x.leaf") == F.col("y.leaf")) & (F.col("x.code") < F.col("y.code")) & near
    )
    return pairs.select(F.col("x.code").alias("a"), F.col("y.code").alias("b")).distinct()


def _path(block: int, mask: int, levels: int) -> Column:
    """Distances to the vantage points of a block's levels, seven bits each, and the block's number."""
    path = F.lit(block << (7 * levels)).cast("long")
    for level in range(levels):
        vantage = xxhash.xxh64_intdigest(f"{block}:{level}", 0)
        distance = F.bit_count(F.col("code").bitwiseXOR(_signed(vantage)).bitwiseAND(_signed(mask)))
        path = path + distance.cast("long") * (1 << (7 * level))
    return path


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Texts without a word, null ones
    included, have fingerprint zero and are linked like any other. Equal fingerprints are merged
    first, so thousands of copies are one entry of the trees. Null ids get a component only
    through documents with an id.
    """
    coded = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = staged(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = components(similar_codes(distinct.select("code"), max_bits)).withColumnRenamed("node", "code")
    rooted = distinct.join(groups, "code", "left").withColumn("root", F.coalesce("root", "code"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = staged(rooted.join(first, "root").select("code", "component_id"), "components")
    return coded.join(names, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each linked group, with all its columns.

    Documents without an id stay: they cannot be told apart.
    """
    dropped = near_duplicates(docs, id_col, text_col).where("doc_id > component_id")
    dropped = dropped.select(F.col("doc_id").alias("dropped_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"))
    return rows.join(dropped.hint("merge"), F.col("row_id") == F.col("dropped_id"), "left_anti").select("row.*")


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
