"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.common import read_table

_UNKNOWN_PENALTY = 10
_CACHED_PARTS = 300_000
_JOINT_BITS = 20
# Scores are whole numbers here, so sums are exact. Their low bits count tokens, of which fewer are better.
_TOKEN_BITS = 40
_NEVER = -(1 << 400)

# Value of the best split that ends in a piece, and of the best that ends in an unknown character.
Ends = tuple[int, int]


class UnigramCounter:
    """Counts the tokens of the best-scoring split of a text.

    Aho-Corasick finds all pieces that end at a character. A character that is no piece may stand
    alone, scoring ten less than the worst piece; adjacent ones are one token. Of splits with equal
    scores the one with the fewest tokens counts.

    Texts are cut where no piece reaches across. What a part adds depends only on whether an
    unknown character stands before it, so frequent parts are worked out once.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        pieces = {piece: score for piece, score in pieces.items() if piece and math.isfinite(score)}
        self.scale = max((score.as_integer_ratio()[1] for score in pieces.values()), default=1)
        values = {piece: int(score * self.scale) << _TOKEN_BITS for piece, score in pieces.items()}
        self.unknown = min(values.values(), default=0) - (_UNKNOWN_PENALTY * self.scale << _TOKEN_BITS)
        self.characters = {piece for piece in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, value in values.items():
            self.automaton.add_word(piece, (len(piece), value - 1))
        self.automaton.make_automaton()
        self.joined = np.zeros(1 << _JOINT_BITS, bool)
        for piece in pieces:
            codes = np.array([*map(ord, piece), 0], np.uint64)
            self.joined[self._joint(codes[:-2], codes[1:-1], codes[2:])] = True
        self.seen: dict[str, tuple[Ends, Ends]] = {}

    @staticmethod
    def _joint(left: np.ndarray, right: np.ndarray, after: np.ndarray | int) -> np.ndarray:
        """Slot of the place between two characters of a piece; ``after`` is 0 where the piece ends there."""
        mixed = (left * np.uint64(0x9E3779B1) ^ right) * np.uint64(0x85EBCA77) ^ np.uint64(after) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _JOINT_BITS)).astype(np.int64)

    def parts(self, text: str) -> list[str]:
        """Cut a text between characters that no piece joins. Equal slots only make a part longer."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        after = np.append(codes[2:], np.uint64(0))[: len(codes) - 1]
        joined = self.joined[self._joint(codes[:-1], codes[1:], 0)] | self.joined[self._joint(codes[:-1], codes[1:], after)]
        cuts = [0, *(np.flatnonzero(~joined) + 1).tolist(), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def _walk(self, part: str, before: Ends) -> Ends:
        """Carry the best values over one part."""
        ends = [before]
        best = [max(before)]
        matches = self.automaton.iter(part) if len(self.automaton) else iter(())
        match = next(matches, None)
        for end, character in enumerate(part):
            known = unknown = _NEVER
            while match and match[0] == end:
                length, value = match[1]
                known = max(known, best[end + 1 - length] + value)
                match = next(matches, None)
            if character not in self.characters:
                unknown = max(ends[end][0] - 1, ends[end][1]) + self.unknown
            ends.append((known, unknown))
            best.append(max(known, unknown))
        return ends[-1]

    def count(self, text: str | None) -> tuple[int | None, float | None]:
        """Tokens and score of a whole text; of an empty text 0 and 0, of a null one null and null."""
        if not text:
            return (None, None) if text is None else (0, 0.0)
        if len(self.seen) > _CACHED_PARTS:
            self.seen.clear()
        known, unknown = 0, _NEVER
        for part in self.parts(text):
            if (steps := self.seen.get(part)) is None:
                steps = (self._walk(part, (0, _NEVER)),) * 2
                if part[0] not in self.characters:
                    steps = steps[0], self._walk(part, (_NEVER, 0))
                if len(part) <= 64:
                    self.seen[part] = steps
            (a, b), (c, d) = steps
            known, unknown = max(known + a, unknown + c), max(known + b, unknown + d)
        total = max(known, unknown)
        tokens = -total & ((1 << _TOKEN_BITS) - 1)
        return tokens, ((total + tokens) >> _TOKEN_BITS) / self.scale


def count_tokens(docs: DataFrame, vocabulary: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document under a unigram vocabulary, and how well it fits: ``doc_id, n_tokens, score``.

    ``vocabulary`` has ``piece`` and ``score``; empty pieces and scores that aren't finite are
    ignored; of a repeated piece the best score counts. It is held whole by every task, as tokenizers do, so it must be of a tokenizer's size.
    Texts are taken as they are. Repeated rows are counted once each, null texts give nulls, and
    extra columns are ignored. Without any usable piece, every character is unknown and scores -10.
    """
    usable = vocabulary.where("piece <> '' AND abs(score) < double('infinity')")
    pieces = {row["piece"]: row["score"] for row in usable.groupBy("piece").agg(F.max("score").alias("score")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("n_tokens long, score double")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = UnigramCounter(shared.value)
        for part in texts:
            yield pd.DataFrame([counter.count(text) for text in part], columns=["n_tokens", "score"], dtype=object)

    counted = docs.select(F.col(id_col).alias("doc_id"), count(F.col(text_col)).alias("counted"))
    return counted.select("doc_id", "counted.n_tokens", "counted.score")


def count_tokens_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and fit of all documents under the vocabulary of the data folder."""
    return count_tokens(read_table(spark, folder, "documents"), read_table(spark, folder, "unigram_vocab"))
