"""Mixing sources to target shares by entropy balancing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.common import WORD, read_table, running_total
from lakesync.session import staged

# Rates are rounded in units of 1 / _UNIT copies, so that running totals are exact.
_UNIT = 1 << 20


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words the mix should take from each source: ``source, source_no, source_size, docs, target``.

    Sources in code-point order, null last, get the weights in turn and share the size of the
    whole corpus by them. No target exceeds ``max_repeats`` times its source's size; what that
    leaves over goes to the other sources by weight. ``sizes`` is first reduced to one row per
    source, and only those rows are ordered as a whole.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("docs")
    )
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = (F.col("source_no") - 1) % len(weights) + 1
    ranked = per_source.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int"))
    )
    # Sources reach their limit in the order of limit per weight. If the first k are at their
    # limit, the others get (total - limits) / (their weights) per weight; the largest such level fits.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    limits = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("limit", F.col("source_size") * max_repeats)
        .withColumn("level", (F.sum("source_size").over(everything) - limits) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_no", "source_size", "docs", "target")
    )


def _rate(max_repeats: int) -> Column:
    """Copies of a document by its source's tilt: exponential in its length, up to the limit."""
    return F.least(F.lit(float(max_repeats)), F.exp(F.col("tilt") * F.col("size") / F.col("mean")))


def balance(sizes: DataFrame, targets: DataFrame, max_repeats: int, tolerance: float = 1e-5) -> DataFrame:
    """The ``tilt`` of each source at which its expected words equal its target.

    Among all document rates that meet the targets, those closest to one copy each (in relative
    entropy) are exponentials of the length, times one factor per source. Newton steps on the
    convex dual find these factors for all sources at once. A step that leaves the bracket of the
    solution is replaced by halving the bracket, so the search always ends. Each step is one
    aggregation over the distinct lengths per source.
    """
    lengths = staged(
        sizes.where("size > 0").groupBy("source_no", "size").agg(F.sum("rows").alias("rows")), "lengths"
    )
    share = F.log(F.col("target") / F.col("source_size"))
    grows = F.col("target") >= F.col("source_size")
    state = targets.where("source_size > 0").withColumn("mean", F.col("source_size") / F.col("docs"))
    state = state.select(
        "source_no",
        "target",
        "mean",
        F.when(grows, 0.0).otherwise(F.col("mean") * share - 1).alias("low"),
        F.when(grows, F.col("mean") * math.log(max_repeats) + 1).otherwise(0.0).alias("high"),
        share.alias("tilt"),
    )
    words = F.col("rows") * F.col("size") * _rate(max_repeats)
    slope = F.when(_rate(max_repeats) < max_repeats, words * F.col("size") / F.col("mean"))
    newton = F.col("tilt") - F.col("words") * F.log(F.col("words") / F.col("target")) / F.nullif("slope", F.lit(0.0))
    above = F.col("words") > F.col("target")
    inside = (newton > F.col("low")) & (newton < F.col("high"))
    while True:
        sums = (
            lengths.join(state.select("source_no", "tilt", "mean"), "source_no")
            .groupBy("source_no")
            .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        )
        state = staged(
            state.join(sums, "source_no")
            .withColumn("low", F.when(above, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("high", F.when(above, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("off", F.abs(F.col("words") / F.col("target") - 1))
            .withColumn("next", F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("tilt", F.when(F.col("off") <= tolerance, F.col("tilt")).otherwise(F.col("next")))
            .select("source_no", "target", "mean", "low", "high", "tilt", "off"),
            "tilts",
        )
        if (state.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            return state.select("source_no", "tilt", "mean")
        state = state.drop("off")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts words (null text: 0) and ``taken`` is ``size * copies``. Rates from ``balance``
    become whole copies by systematic rounding: documents of a source are lined up from long to
    short, and a copy is taken whenever the running total of rates passes the middle between two
    whole numbers. So any run of documents gets its share to within one copy, and reruns agree.
    Texts without a word keep one copy, which takes nothing. Repeated rows (same id, source and
    size) are mixed as one and get the same copies. Null sources form one source.
    """
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sizes = staged(sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    targets = staged(source_targets(sizes, weights, max_repeats), "targets")
    known = targets.withColumnRenamed("source", "known_source").drop("docs")
    numbered = sizes.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")
    tilts = balance(numbered, targets, max_repeats)
    units = F.coalesce(F.round(_rate(max_repeats) * _UNIT), F.lit(_UNIT)).cast("long")
    rated = numbered.join(tilts, "source_no", "left").select(
        "doc_id", "source", "size", "rows", "source_no", "source_size", "target", units.alias("units")
    )
    order = [F.col("size").desc(), F.xxhash64("doc_id"), F.col("doc_id")]
    placed = running_total(rated, "source_no", order, "units")
    passed = F.floor((F.col("before") + F.col("units") + _UNIT // 2) / _UNIT)
    copies = (passed - F.floor((F.col("before") + _UNIT // 2) / _UNIT)).cast("long")
    return (
        placed.withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken", "rows")
        .withColumn("rows", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .drop("rows")
    )


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as ``mix_sources`` takes it, with all its columns."""
    mix = mix_sources(docs, id_col, text_col, source_col)
    mix = mix.where("copies > 0").select("doc_id", "source", "size", "copies").distinct().hint("merge")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("row_id"),
        F.col(source_col).alias("row_source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).alias("row_size"),
    )
    same = (
        F.col("row_id").eqNullSafe(F.col("doc_id"))
        & F.col("row_source").eqNullSafe(F.col("source"))
        & (F.col("row_size") == F.col("size"))
    )
    repeated = rows.join(mix, same).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return repeated.select("row.*")


def mix_sources_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all documents, with sources weighing 5, 2 and 1 in turn, takes each one."""
    return mix_sources(read_table(spark, folder, "documents"))
