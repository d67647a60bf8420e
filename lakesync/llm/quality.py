"""Text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.common import held_out, read_table

_TERMS = 4096  # hashed vocabulary
_CAPITALS, _SMALL, _DIGITS = re.compile(r"[^\W\d_a-z]+"), re.compile(r"[^\W\d_A-Z]+"), re.compile(r"\d+")
_CACHED_WORDS = 300_000
_BLOCK = 256  # documents compared at once


class Terms:
    """Hashed terms of a text: its words, their shapes, and how much it repeats itself."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, int]] = {}

    def _places(self, word: str) -> tuple[int, int]:
        shape = _DIGITS.sub("0", _SMALL.sub("a", _CAPITALS.sub("A", word)))
        plain = word.lower().strip(".,;:!?")
        places = tuple(zlib.crc32(t.encode("utf-8", "replace")) % _TERMS for t in (f"shape {shape}", f"word {plain}"))
        if len(word) <= 64:
            self.known[word] = places
        return places

    def vector(self, text: str | None) -> np.ndarray:
        """Dampened shares of all terms of a whole text; zero terms for an empty one but its length."""
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        words = Counter((text or "").split())
        total = sum(words.values())
        places = np.array([self.known.get(w) or self._places(w) for w in words], dtype=int).reshape(-1, 2)
        counts = np.fromiter(words.values(), float, len(words))
        out = np.bincount(places.ravel(), np.repeat(counts, 2), _TERMS) / max(total, 1)
        repeats = int(8 * (1 - len(words) / total)) if total else 9
        top = int(8 * max(words.values()) / total) if total else 9
        for term in (f"repeats {repeats}", f"top {top}", f"length {min(total, 1 << 20).bit_length()}"):
            out[zlib.crc32(term.encode()) % _TERMS] += 0.2
        return np.sqrt(out)


@dataclass
class LabelledSpace:
    """A latent-semantic space with the labelled documents it was learned from."""

    weights: np.ndarray  # inverse document frequency of each term
    axes: np.ndarray  # terms by dimensions
    vectors: np.ndarray  # labelled documents, unit length
    labels: np.ndarray
    neighbours: int

    def place(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors of documents in the latent space."""
        at = (terms * self.weights).astype("float32") @ self.axes
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-12)

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Mean label of each document's nearest labelled ones, weighted by cosine similarity."""
        cosines = self.place(terms) @ self.vectors.T
        k = min(self.neighbours, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(float) ** 8
        return (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def learn_space(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    fit_documents: int = 4000,
    dimensions: int = 48,
    neighbours: int = 15,
) -> LabelledSpace | None:
    """Learn from about ``fit_documents`` labelled documents, chosen by a hash of the id.

    Both labels get half of the sample where they are frequent enough. Only the hashed term
    vectors of this bounded sample reach the driver. None if no document has a label.
    """
    marked = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
    marked = marked.where("label IN (0, 1) AND label_id IS NOT NULL").groupBy("label_id").agg(F.max("label").alias("label"))
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    if not counts:
        return None
    share = F.when(F.col("label") == 1, fit_documents / 2 / counts.get(1, 1)).otherwise(fit_documents / 2 / counts.get(0, 1))
    picked = marked.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) / 1e6 < share)
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = sample.join(F.broadcast(picked), F.col("doc_id") == F.col("label_id"))

    def as_terms(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = Terms()
        for part in parts:
            vectors = [terms.vector(t).astype("float32").tobytes() for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"].astype(str), "label": part["label"], "terms": vectors})

    rows = sample.select("doc_id", "text", "label").mapInPandas(as_terms, "doc_id string, label int, terms binary")
    found = rows.toPandas().sort_values(["doc_id", "terms"])
    if found.empty:
        return None
    terms = np.stack([np.frombuffer(t, "float32") for t in found["terms"]])
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype("float32") + 0.1
    space = LabelledSpace(weights, _axes(terms * weights, dimensions), terms[:0], found["label"].to_numpy(float), neighbours)
    space.vectors = space.place(terms)
    return space


def _axes(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(7).standard_normal((matrix.shape[1], dimensions)).astype("float32")
    for _ in range(8):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return basis


def quality_score(text: Column, spark: SparkSession, space: LabelledSpace | None) -> Column:
    """Score from 0 to 1 of a whole text, null counting as empty; 0.5 if nothing could be learned."""
    if space is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(vars(space))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms, local = Terms(), LabelledSpace(**shared.value)
        for part in texts:
            blocks = [part.iloc[i : i + _BLOCK] for i in range(0, len(part), _BLOCK)]
            votes = [local.vote(np.stack([terms.vector(t) for t in block])) for block in blocks]
            yield pd.Series(np.concatenate(votes) if votes else [], dtype=float)

    return score(text)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = 0.7,
) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    Only labels of documents that are not held out are learned from.
    """
    space = learn_space(docs, labels.where(~held_out(F.col(id_col))), label_col, id_col, text_col)
    score = quality_score(F.col(text_col), docs.sparkSession, space)
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, as the labels mark it."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
