"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are mined as Toivonen proposed. A sample proposes phrases; one pass over all texts
then counts exactly these and their negative border, the phrases of which only all shorter parts
were proposed. Where a border phrase turns out frequent, longer ones may have been missed, so
further passes count what became possible, until nothing new is frequent. The sample decides how
many passes there are, never the result.

These passes tell phrases apart by 64-bit hashes, as nearly all phrases of the border are rare and
their texts need not be moved. Equal hashes can only make a phrase look more frequent than it is.
A last pass counts the phrases that look frequent by their texts, and these counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm.common import read_table
from lakesync.session import short_lived_shuffles, staged

# Frequent phrases reach the tasks as a bit set of their hashes, 8 MB however many they are. Two
# phrases with the same bit only make a pass count more than it has to.
SLOT_BITS = 26
CHUNK = 4_000_000  # characters counted at a time
SLICE = 100_000  # phrases passed on at a time

# Capital letters become small, the marks that end a piece become full stops, and tabs spaces.
MARKS = b",;:!?\n\x0b\x0c\r"
_FROM = bytes(range(65, 91)) + MARKS + b"\t"
LETTERS = bytes.maketrans(_FROM, bytes(range(97, 123)) + b"." * len(MARKS) + b" ")

COUNTS = "lang string, words int, phrase string, f long"
ARROW_COUNTS = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("f", pa.int64())])
HASHES = "words int, hash long, f long"
ARROW_HASHES = pa.schema([("words", pa.int32()), ("hash", pa.int64()), ("f", pa.int64())])


class _Numbers(dict):
    """Numbers words as they are met; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return (bits[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _split(text: str) -> list[bytes]:
    """The words of a text, with a full stop after every piece."""
    return f"{text}.".encode().translate(LETTERS).replace(b".", b" . ").split()


def _numbered(texts: list[str], seed: int) -> tuple[np.ndarray, _Numbers, np.ndarray]:
    """All words of the texts as numbers, the number of each word, and the hash of each number."""
    numbers = _Numbers({b".": 0})
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(map(_split, texts))), np.int64)
    return ids, numbers, np.array([xxhash.xxh64_intdigest(word, seed) for word in numbers], np.uint64)


def _longer(hashed: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those of the phrases without their last word and of that word."""
    return (hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ last) * np.uint64(0xD6E8FEB86659FD93)


def hash_chunk(texts: list[str], seed: int, longest: int, known: np.ndarray, before: np.ndarray | None) -> Iterator[tuple]:
    """Count the phrases that ``known`` makes possible and ``before`` did not, by their hashes.

    A phrase is possible when both phrases that lack one of its end words are known. Without
    ``before``, single words are counted too. Yields ``(words, hashes, counts)``.
    """
    ids, _, hashes = _numbered(texts, seed)
    if before is None:
        yield 1, hashes[1:], np.bincount(ids, minlength=len(hashes))[1:]
    all_hashes = hashed = hashes[ids]
    whole = ids > 0
    for length in range(2, longest + 1):
        ends = _has(known, hashed)
        whole = whole[:-1] & (ids[length - 1 :] > 0)
        chosen = whole & ends[:-1] & ends[1:]
        if before is not None and chosen.any():
            ends = _has(before, hashed)
            chosen &= ~(ends[:-1] & ends[1:])
        hashed = _longer(hashed, all_hashes[length - 1 :])
        yield length, *np.unique(hashed[chosen], return_counts=True)


def count_chunk(texts: list[str], seed: int, longest: int, known: np.ndarray, before: np.ndarray | None = None) -> Iterator[tuple]:
    """Count the words and phrases that ``known`` has and ``before`` had not, and all words together as a phrase of no words.

    Yields ``(words, phrases, counts, hashes)``.
    """
    ids, numbers, hashes = _numbered(texts, seed)
    yield 0, pa.array([""]), np.array([np.count_nonzero(ids)]), np.zeros(1, np.uint64)
    words = pa.array(numbers, pa.binary()).cast(pa.string())
    all_hashes = hashed = hashes[ids]
    whole = ids > 0
    for length in range(1, longest + 1):
        if length > 1:
            whole = whole[:-1] & (ids[length - 1 :] > 0)
            hashed = _longer(hashed, all_hashes[length - 1 :])
        chosen = whole & _has(known, hashed)
        if before is not None:
            chosen &= ~_has(before, hashed)
        at = np.flatnonzero(chosen)
        codes = np.zeros(len(at), np.int64)
        for i in range(length):
            _, first, codes, counts = np.unique(
                codes * len(words) + ids[at + i], return_index=True, return_inverse=True, return_counts=True)
        for low in range(0, len(first), SLICE):
            starts = at[first[low : low + SLICE]]
            phrases = pc.binary_join_element_wise(*(words.take(pa.array(ids[starts + i])) for i in range(length)), " ")
            yield length, phrases, counts[low : low + SLICE], hashed[starts]


def chunks(part: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    """The texts of each language, so many at a time that they have about ``CHUNK`` characters."""
    lengths = pc.utf8_length(part["text"]).to_numpy()
    for lang in part["lang"].unique():
        rows = np.flatnonzero(pc.equal(part["lang"], lang).to_numpy(zero_copy_only=False))
        number = lengths[rows].cumsum(dtype=np.int64) // CHUNK
        for some in np.split(rows, np.flatnonzero(np.diff(number)) + 1):
            yield lang.as_py(), part["text"].take(pa.array(some)).to_pylist()


def count_hashes(texts: DataFrame, longest: int, known: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Number of occurrences of every phrase that became possible, by hash, over all ``lang, text`` rows."""
    shared = texts.sparkSession.sparkContext.broadcast((known, before))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for lang, some in chunks(part):
                for words, hashes, counts in hash_chunk(some, xxhash.xxh32_intdigest(lang), longest, *shared.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(words, pa.int32()), len(hashes)), pa.array(hashes.view(np.int64)),
                         pa.array(counts, pa.int64())], schema=ARROW_HASHES)

    return texts.mapInArrow(count, HASHES).groupBy("words", "hash").agg(F.sum("f").alias("f"))


def count_phrases(texts: DataFrame, longest: int, known: np.ndarray) -> DataFrame:
    """Exact number of occurrences of every phrase that is known, over all ``lang, text`` rows."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for lang, some in chunks(part):
                for words, phrases, counts, _ in count_chunk(some, xxhash.xxh32_intdigest(lang), longest, shared.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(phrases)), pa.repeat(pa.scalar(words, pa.int32()), len(phrases)), phrases,
                         pa.array(counts, pa.int64())], schema=ARROW_COUNTS)

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f"))


def _bits(frequent: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits of all phrases and of those that can be part of a longer one. They are put together on
    Spark, so the driver gets two bit sets."""
    slot = F.shiftrightunsigned("hash", 64 - SLOT_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    rows = frequent.withColumn("slot", slot).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(bit).alias("all"), F.bit_or(F.when(F.col("words") < longest, bit).otherwise(F.lit(0))).alias("parts")).toArrow()
    both = np.zeros((2, 1 << (SLOT_BITS - 6)), np.uint64)
    for bits, name in zip(both, ("all", "parts")):
        bits[rows["at"].to_numpy()] = rows[name].to_numpy().view(np.uint64)
    return both[0], both[1]


def frequent_bits(texts: DataFrame, min_count: int, longest: int, proposed: np.ndarray) -> np.ndarray:
    """The bits of all phrases of up to ``longest`` words that occur ``min_count`` times.

    ``proposed`` has the bits of phrases that may be frequent. Each pass counts phrases once
    possible; the search is closed when a pass finds no frequent phrase that makes longer ones possible.
    """
    found, known, before = np.zeros_like(proposed), proposed, None
    while True:
        with short_lived_shuffles(texts.sparkSession):
            new, parts = _bits(count_hashes(texts, longest, known, before).where(F.col("f") >= min_count), longest)
        found |= new
        before, known = known, known | parts
        if np.array_equal(before, known):
            return found


def frequent_phrases(texts: DataFrame, min_count: int, longest: int, proposed: np.ndarray) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``min_count`` times, with exact counts."""
    known = frequent_bits(texts, min_count, longest, proposed)
    with short_lived_shuffles(texts.sparkSession):
        counted = count_phrases(texts, longest, known)
        return staged(counted.where((F.col("f") >= min_count) | (F.col("words") == 0)), "phrases")


def _slice(first: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def best_cuts(found: DataFrame) -> DataFrame:
    """Phrases of several words with their weakest cut: ``a`` occurrences, ``l`` and ``r`` of both parts, ``score``.

    The score of a cut is ``1000000 * a * a / (l * r)``, rounded down; products are exact up to 38
    digits. Of equally weak cuts the first counts.
    """
    phrases = found.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", _slice(F.lit(1), F.col("k")).alias("left"), _slice(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    parts = found.where("words > 0")
    sides = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    exact = lambda name: f"cast({name} AS decimal(15,0))"
    score = F.expr(f"cast({exact('a')} * {exact('a')} * 1000000BD AS decimal(38,0)) div ({exact('l')} * {exact('r')})")
    return sides.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame, longest: int, share: int = 50) -> DataFrame:
    """Drop phrases that mostly occur inside a longer one: in at least ``share`` percent of their cases."""
    inside = [F.when(F.col("words") >= first + length, _slice(F.lit(first + 1), F.lit(length)))
              for length in range(2, longest) for first in range(longest - length + 1)]
    if not inside:
        return phrases
    longer = phrases.select("lang", F.col("a").alias("longer"), "words", F.explode(F.array(*inside)).alias("part"),
                            ).where(F.size(F.split("part", " ")) < F.col("words"))
    most = staged(longer.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("longer").alias("longer")), "fragments")
    kept = F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))
    return phrases.join(most, ["lang", "phrase"], "left").where(kept).drop("longer")


def collocations(docs: DataFrame, min_count: int = 10, longest: int = 3, top: int = 2000, sample: int = 16,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split into pieces at punctuation and line ends and these into words at spaces; capital
    letters A to Z count as small ones. A phrase has 2 to ``longest`` words of one piece and occurs
    ``a`` times, at least ``min_count``; ``l`` and ``r`` are the occurrences of its two parts and
    ``n`` all words of the language. Ties in the score go to the more frequent phrase, then to the
    first in byte order. Null texts are empty, a null language is ``und``; repeated rows count each
    time; extra columns are ignored; an empty table gives no rows.

    One text in ``sample`` proposes phrases; every count is over all texts.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    nothing = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    some = staged(texts.where(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0), "sample")
    proposed = frequent_bits(some, max(2, min_count // sample), longest, nothing)
    found = frequent_phrases(texts, min_count, longest, proposed)
    scored = staged(best_cuts(found), "collocations")
    totals = found.where("words = 0").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_fragments(scored, longest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, over all documents."""
    return collocations(read_table(spark, folder, "documents"))
