"""Packing tokenized documents into fixed-length sequences, best fit first."""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesync.llm.common import read_table, running_total
from lakesync.session import staged

# How the byte-level vocabulary splits a text before merging: contractions, words, numbers, signs, space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer texts may hold runs of white space that the fast encoder can't split.
LONG_TEXT = 200_000
# Pieces that a task hands over at once, so that it never holds the tokens of many documents.
SLICE = 2_000


def _shown_bytes() -> dict[str, int]:
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


# Vocabulary files write bytes as printable characters: those that print stand for themselves, the
# others follow from code point 256 on.
SHOWN_BYTES = _shown_bytes()


class ByteEncoder:
    """Token ids of whole texts, as the tokenizers library gives them for a vocabulary file."""

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary, self.fast, self.exact = vocabulary, load_byte_bpe(vocabulary), None

    def encode(self, text: str) -> list[int]:
        if len(text) <= LONG_TEXT:
            return self.fast.encode(text, allowed_special="all")
        self.exact = self.exact or Tokenizer.from_file(self.vocabulary)
        return self.exact.encode(text, add_special_tokens=False).ids


def load_byte_bpe(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary file, giving the ids that file defines.

    Ids grow in merge order.
    """
    with open(vocabulary, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(map(SHOWN_BYTES.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize whole texts and cut them: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``token_ids``.

    A document is its token ids and then ``end_id`` (a null text: ``end_id`` alone). Documents
    longer than ``capacity`` are cut so that all pieces but the first are full.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["token_ids"] if with_ids else [])]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, rows = ByteEncoder(vocabulary), []
        for part in parts:
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids = np.array([*encoder.encode(text or ""), end_id], dtype="<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    part_ids = ids[start:end]
                    row = doc_id, piece, start, end - start, zlib.crc32(part_ids.tobytes())
                    rows.append((*row, part_ids.astype("int32")) if with_ids else row)
                    start = end
                    if len(rows) == SLICE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        yield pd.DataFrame(rows, columns=columns)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, schema + (", token_ids array<int>" if with_ids else ""))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place whole classes of equally long pieces, longest first, each into the tightest gap it fits.

    ``counts`` has the number of pieces by length. Sequences with equally large gaps form runs, so
    both sides have at most ``capacity`` classes however large the corpus is. A sweep takes the
    smallest gap that still fits, fills its run by rank and puts the rest of each gap back; pieces
    without a gap open new sequences. Returns rows ``(length, rank_from, rank_to, sequence,
    per_sequence, offset)``: pieces of that length and rank go to consecutive sequences from
    ``sequence`` on, ``per_sequence`` to each, from ``offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, sequences)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            gap = min((g for g in gaps if g >= length), default=capacity)
            first, many = gaps[gap].pop() if gap in gaps else (opened, total)
            if gap in gaps and not gaps[gap]:
                del gaps[gap]
            each = gap // length
            placed = min(total - rank, many * each)
            full, over = divmod(placed, each)
            used = full + (over > 0)
            if first == opened:
                opened += used
            elif used < many:
                gaps[gap].append((first + used, many - used))
            plan.append((length, rank, rank + placed, first, each, capacity - gap))
            for sequence, run, pieces in ((first, full, each), (first + full, int(over > 0), over)):
                if run and gap - pieces * length:
                    gaps[gap - pieces * length].append((sequence, run))
            rank += placed
    return plan


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, with
    ``with_ids`` also its ``token_ids``, which make the rows training data. Pieces
    are range-sorted by length and ranked within it. ``best_fit`` matches the classes of equal
    length with gaps, and each piece finds its sequence by its rank. Only the number of pieces by
    length, at most ``capacity`` numbers, passes through the driver. Repeated rows are packed
    once each.
    """
    pieces = staged(cut_pieces(docs, vocabulary, capacity, end_id, id_col, text_col, with_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        best_fit(counts, capacity),
        "length long, rank_from long, rank_to long, first_sequence long, per_sequence long, first_offset long",
    )
    order = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece")]
    ranked = running_total(pieces.withColumn("one", F.lit(1)), "length", order, "one")
    step = F.col("before") - F.col("rank_from")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("before >= rank_from AND before < rank_to")
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + step % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
            *(["token_ids"] if with_ids else []),
        )
    )


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_vocabulary())
