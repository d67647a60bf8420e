"""Approximate nearest neighbours by stable projections and a kd-tree."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.common import read_table
from lakesync.session import staged

_PROJECTED = 8  # even, for the closed form of the chi-square distribution
_QUERY_BLOCK = 20_000  # queries that meet one cell in one task


@dataclass
class ProjectedTree:
    """A kd-tree over a few random projections of the vectors.

    Vectors get one more coordinate that makes them equally long. Then the order by distance is
    the order by inner product. Coordinates are projected with normal (2-stable) weights.
    """

    length: float
    axes: np.ndarray
    splits: list[tuple[int, float]]  # of the inner nodes, in heap order: axis and value
    low: np.ndarray  # corners of the cells
    high: np.ndarray

    def project(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Projections of data vectors, or of queries scaled to the same length."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            return vectors / norms * self.length @ self.axes[:-1]
        rest = np.sqrt(np.maximum(self.length**2 - norms**2, 0))
        return np.hstack([vectors, rest]) @ self.axes

    def cell(self, points: np.ndarray) -> np.ndarray:
        """Number of the cell each projected point lies in."""
        node = np.zeros(len(points), dtype=int)
        axes = np.array([a for a, _ in self.splits], dtype=int)
        values = np.array([v for _, v in self.splits])
        for _ in range(len(self.low).bit_length() - 1):
            node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > values[node])
        return node - len(self.splits)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each projected query to each cell."""
        out = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            at = points[:, axis, None]
            out += np.maximum(np.maximum(self.low[:, axis] - at, at - self.high[:, axis]), 0) ** 2
        return out


def fit_tree(sample: np.ndarray, length: float, depth: int) -> ProjectedTree:
    """Split the projected sample in halves ``depth`` times, each node along its widest axis."""
    axes = np.random.default_rng(11).standard_normal((sample.shape[1] + 1, _PROJECTED))
    tree = ProjectedTree(length, axes, [], np.empty(0), np.empty(0))
    points = tree.project(sample, queries=False)
    open_cells = [(points, np.full(_PROJECTED, -np.inf), np.full(_PROJECTED, np.inf))]
    for _ in range(depth):
        halves = []
        for inside, low, high in open_cells:
            axis = int(np.ptp(inside, axis=0).argmax()) if len(inside) else 0
            value = float(np.median(inside[:, axis])) if len(inside) else 0.0
            tree.splits.append((axis, value))
            left, right = high.copy(), low.copy()
            left[axis] = right[axis] = value
            beyond = inside[:, axis] > value
            halves += [(inside[~beyond], low, left), (inside[beyond], right, high)]
        open_cells = halves
    tree.low, tree.high = (np.array([c[i] for c in open_cells]) for i in (1, 2))
    return tree


def chi_square(x: np.ndarray, freedom: int = _PROJECTED) -> np.ndarray:
    """Distribution function of the chi-square distribution for even degrees of freedom."""
    half = np.minimum(np.asarray(x, dtype=float) / 2, 700)
    return 1 - np.exp(-half) * sum(half**j / math.factorial(j) for j in range(freedom // 2))


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    confidence: float = 0.97,
    fit_rows: int = 50_000,
    cell_rows: int = 2_000,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product per query row: ``query_id, rank, vec_id, score``.

    ``queries`` is a condition on the rows of ``vectors``. Every other row is a candidate. Null
    and zero vectors and those with null or non-finite parts take no part, nor do vectors of
    another dimension than most. Repeated ids count once; ties go to the smaller id.

    The tree is fitted on about ``fit_rows`` rows, and all rows are put into its cells. A query
    visits cells from near to far in the projection, in growing steps, and compares all vectors
    there exactly. It stops when a vector closer than its ``k``-th best would, by the chi-square
    distribution of projected distances, have shown up with probability ``confidence``. Equal
    vectors are merged before the search, so one frequent vector doesn't fill a cell.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).where(F.col("vec_id").isNotNull() & usable & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == common["n"]).dropDuplicates(["vec_id"])

    # Equal vectors become one group, which needs no more than its k + 1 smallest ids.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.select("vec_id", "vector").withColumn("n", first).where(F.col("n") <= k + 1)
    groups = staged(
        few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("group_id", F.col("ids")[0]),
        "vectors",
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = groups.agg(F.count("*"), F.max(F.sqrt(squares))).first()
    chance = F.pmod(F.xxhash64("group_id"), F.lit(1_000_000)) / 1e6
    sample = groups.where(chance < fit_rows / count).select("group_id", "vector").toPandas().sort_values("group_id")
    depth = max(0, math.ceil(math.log2(count / cell_rows)))
    depth = min(depth, max(0, len(sample).bit_length() - 1))
    points = np.stack(sample["vector"]) if len(sample) else np.zeros((0, common["n"]))
    tree = spark.sparkContext.broadcast(vars(fit_tree(points, longest, depth)))

    @F.pandas_udf("int")
    def cell_of(part: pd.Series) -> pd.Series:
        local = ProjectedTree(**tree.value)
        return pd.Series(local.cell(local.project(np.stack(part), queries=False)))

    placed = staged(groups.select("group_id", "vector", cell_of("vector").alias("cell")), "cells")
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector")
    questions = staged(asking, "queries")
    blocks = max(1, math.ceil(questions.count() / _QUERY_BLOCK))
    asking = questions.withColumn("worst", F.lit(float("-inf")))
    best, start, step = None, 0, 1
    while start < 1 << depth:
        visits = _visits(asking, tree, start, start + step, confidence, blocks)
        found = _search_cells(visits, placed, blocks, k + 1)
        found = found if best is None else best.union(found)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "group_id")
        best = staged(found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n"), "found")
        full = best.groupBy("query_id").agg(F.min("score").alias("worst"), F.count("*").alias("n")).where(F.col("n") > k)
        asking = questions.join(full.drop("n"), "query_id", "left").fillna(float("-inf"), ["worst"])
        start, step = start + step, step * 4
    own = groups.select("group_id", F.explode("ids").alias("vec_id"))
    answers = best.join(own, "group_id").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _visits(asking: DataFrame, tree, start: int, end: int, confidence: float, blocks: int) -> DataFrame:
    """Queries with the cells they visit next: those from ``start`` to ``end`` by distance that the test keeps."""

    def choose(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = ProjectedTree(**tree.value)
        for part in parts:
            if part.empty:
                continue
            vectors = np.stack(part["vector"])
            distances = local.distances(local.project(vectors, queries=True))
            cells = np.argsort(distances, axis=1, kind="stable")[:, start:end]
            near = np.take_along_axis(distances, cells, axis=1)
            # Squared distance to the worst vector kept, after scaling the query to full length.
            scale = local.length / np.linalg.norm(vectors, axis=1)
            bound = np.maximum(2 * local.length**2 - 2 * scale * part["worst"].to_numpy(), 1e-12)[:, None]
            row, column = np.nonzero(chi_square(near / bound) < confidence)
            yield pd.DataFrame(
                {
                    "query_id": part["query_id"].to_numpy()[row],
                    "worst": part["worst"].to_numpy()[row],
                    "vector": list(vectors[row]),
                    "cell": cells[row, column],
                    "block": row % blocks,
                }
            )

    return asking.mapInPandas(choose, "query_id long, worst double, vector array<double>, cell int, block int")


def _search_cells(visits: DataFrame, placed: DataFrame, blocks: int, k: int) -> DataFrame:
    """Exact inner products of queries with all vectors of the cells they visit.

    Of each cell, the ``k`` best come back, without those below the worst that the query already has.
    """

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(there):
            there = there.sort_values("group_id")
            data, ids = np.stack(there["vector"]), there["group_id"].to_numpy()
            for at in range(0, len(asked), 500):
                part = asked.iloc[at : at + 500]
                ask = np.stack(part["vector"])
                products = ask @ data.T
                n = min(k, len(ids))
                top = np.argpartition(-products, n - 1, axis=1)[:, :n]
                least = np.take_along_axis(products, top, axis=1).min(axis=1, keepdims=True)
                tied = (products >= least).sum(axis=1) > n  # then the smaller ids count
                top[tied] = np.argsort(-products[tied], axis=1, kind="stable")[:, :n]
                scores = np.einsum("qd,qnd->qn", ask, data[top])
                row, column = np.nonzero(scores >= part["worst"].to_numpy()[:, None])
                found = {
                    "query_id": part["query_id"].to_numpy()[row],
                    "group_id": ids[top[row, column]],
                    "score": scores[row, column],
                }
                out.append(pd.DataFrame(found))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "group_id": [], "score": []})

    data = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return (
        visits.groupBy("cell", "block")
        .cogroup(data.groupBy("cell", "block"))
        .applyInPandas(search, "query_id long, group_id long, score double")
    )


def nearest_neighbours_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
