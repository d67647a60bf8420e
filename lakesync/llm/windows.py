"""Packing documents into training windows that are all full, by multiway differencing.

Every task packs the documents it reads, a group of windows at a time, so nothing is shuffled and
the packing costs little beside the tokenizer.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesync.llm.common import read_table
from lakesync.llm.packing import SHOWN_BYTES

ID_BYTES = 4  # ids are kept as little-endian unsigned 32-bit numbers
CACHE_BYTES = 128 << 20

Piece = tuple[int, int, int]  # document number, first token, tokens
Window = tuple[int, tuple[Piece, ...]]  # tokens, pieces


# Texts of these characters alone are in normal form C, and each of their letters has its own small letter.
PLAIN = "\t\n\r -~\xa0-\u02ff\u0400-\u045f\u2010-\u2027"
ALL_PLAIN = re.compile(f"[{PLAIN}]*+")
LONGEST_WORD = 500  # the fast encoder's time grows with the square of a word's length
# How such a vocabulary prepares a text: normal form, spaces, small letters, then these words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def is_plain(text: str) -> bool:
    """Whether a text has only plain characters and no special token, such as ``<|endoftext|>``."""
    return "<|" not in text and ALL_PLAIN.fullmatch(text) is not None


def plain_words() -> re.Pattern:
    """``SPLIT`` for plain texts in small letters, with the letters first, as most words are of letters."""
    plain = re.findall(f"[{PLAIN}]", "".join(map(chr, range(0x2028))))
    small = sorted(set("".join(plain).lower()))
    letters, digits = ("".join(c for c in small if unicodedata.category(c)[0] == kind) for kind in "LN")
    return re.compile(f"[{letters}]+|" + SPLIT.replace(r"\p{L}", letters).replace(r"\p{N}", digits))


def load_word_bpe(vocabulary: str) -> tiktoken.Encoding | None:
    """An encoder for words that each end in a space, or None if the file prepares texts in another way.

    The file marks tokens that end a word with ``</w>``; here they end in the space.
    """
    with open(vocabulary, encoding="utf-8") as f:
        config = json.load(f)
    model, steps = config["model"], (config["normalizer"] or {}).get("normalizers", [])
    patterns = [p.get("pattern") for p in (config["pre_tokenizer"] or {}).get("pretokenizers", [])]
    made = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if ([s["type"] for s in steps], patterns, model["end_of_word_suffix"]) != (NORMALIZERS, [{"Regex": SPLIT}, None], "</w>") or made != sorted(made):
        return None
    special = {t["content"] for t in config["added_tokens"]}
    ranks = {}
    for token, number in model["vocab"].items():
        if token not in special:
            word = token.removesuffix("</w>")
            ranks[bytes(map(SHOWN_BYTES.__getitem__, word)) + b" " * (word != token)] = number
    return tiktoken.Encoding("word_bpe", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class KnownIds(dict):
    """Ids by text, as bytes; the ids of a missing word are found when it is first asked for."""

    def __init__(self, encode_word: Callable[[str], list[int]]) -> None:
        self.encode_word, self.held = encode_word, 0

    def __missing__(self, word: str) -> bytes:
        return self.keep(word, self.encode_word(word))

    def keep(self, text: str, ids: list[int]) -> bytes:
        self[text] = found = array("I", ids).tobytes()
        self.held += len(text) + len(found) + 150
        return found


class SpacedTokenizer:
    """Token ids of whole texts, for vocabularies that drop white space.

    Plain texts are split into words here, and new words go through a fast encoder. For all others,
    no token of such a vocabulary reaches over a space, so a text's ids are those of its parts between
    spaces. Each frequent word or part is encoded once. What is kept of them is bounded.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.vocabulary, self.fast, self.words = vocabulary, load_word_bpe(vocabulary), plain_words()
        self.known = KnownIds(self._encode_word)

    @cached_property
    def exact(self) -> Tokenizer:
        return Tokenizer.from_file(self.vocabulary)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the tokenizer gives them for the whole of it."""
        if self.known.held > CACHE_BYTES:
            self.known = KnownIds(self._encode_word)
        plain = [self.fast is not None and is_plain(text) for text in texts]
        split = [self.words.findall(text.lower()) if simple else text.replace("\n", " ").split(" ") for text, simple in zip(texts, plain)]
        new = [part for part in set().union(*(parts for parts, simple in zip(split, plain) if not simple)) if part not in self.known]
        if new:
            for part, found in zip(new, self.exact.encode_batch_fast(new, add_special_tokens=False)):
                self.known.keep(part, found.ids)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def _encode_word(self, word: str) -> list[int]:
        if len(word) > LONGEST_WORD:
            return self.exact.encode(word, add_special_tokens=False).ids
        return self.fast.encode_ordinary(f"{word} ")


def difference(pieces: list[Piece], windows: int) -> list[Window]:
    """Spread pieces over ``windows`` windows of nearly equal size.

    Every piece starts as a partition of its own, with all other windows empty. The two partitions
    with the largest imbalance are merged again and again, the fullest windows of one with the
    emptiest of the other, so that their imbalances cancel out.
    """
    heap = [(-n, i, [(n, ((doc, start, n),)), *[(0, ())] * (windows - 1)]) for i, (doc, start, n) in enumerate(pieces)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = sorted(((m + n, p + q) for (m, p), (n, q) in zip(a, reversed(b))), key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], made, merged))
        made += 1
    return heap[0][2]


def level(windows: list[Window], capacity: int) -> list[list[Piece]]:
    """Cut what exceeds ``capacity`` off the longest piece of each such window, and fill the gaps with it."""
    surplus, level_ones = [], []
    for size, pieces in windows:
        pieces = sorted(pieces, key=lambda p: p[2])
        while size > capacity:
            doc, start, n = pieces.pop()
            cut = min(n, size - capacity)
            surplus.append((doc, start + n - cut, cut))
            if cut < n:
                pieces.append((doc, start, n - cut))
            size -= cut
        level_ones.append((size, pieces))
    for size, pieces in level_ones:
        while size < capacity and surplus:
            doc, start, n = surplus.pop()
            fits = min(n, capacity - size)
            pieces.append((doc, start, fits))
            if fits < n:
                surplus.append((doc, start + fits, n - fits))
            size += fits
    return [pieces for _, pieces in level_ones]


def full_windows(lengths: Iterator[int], capacity: int, group: int) -> Iterator[list[Piece]]:
    """The pieces of each window, for documents of the given lengths.

    A document that exceeds the capacity fills windows of its own first. What remains is gathered
    until it fills ``group`` windows, and the last document is cut there. The end of the stream
    fills as many windows as it can, and the rest of fewer tokens than one window is cut into
    windows of powers of two. So every window has ``capacity`` tokens or a power of two.
    """
    held: list[Piece] = []
    total = 0

    def take(tokens: int) -> list[Piece]:
        """Remove the first ``tokens`` tokens of what is held."""
        nonlocal held, total
        taken, total = [], total - tokens
        while tokens:
            doc, start, n = held.pop(0)
            taken.append((doc, start, min(n, tokens)))
            if n > tokens:
                held.insert(0, (doc, start + tokens, n - tokens))
            tokens -= taken[-1][2]
        return taken

    for doc, length in enumerate(lengths):
        alone = length - length % capacity if length > capacity else 0
        yield from ([(doc, start, capacity)] for start in range(0, alone, capacity))
        if length > alone:
            held.append((doc, alone, length - alone))
            total += length - alone
        if total >= group * capacity:
            yield from level(difference(take(group * capacity), group), capacity)
    if total >= capacity:
        windows = total // capacity
        yield from level(difference(take(windows * capacity), windows), capacity)
    while total:
        yield take(1 << (total.bit_length() - 1))


def pack_windows(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, group: int = 64,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into windows that need no padding.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. A
    document is its token ids and then ``end_id`` (a null or empty text: ``end_id`` alone). Windows
    hold ``capacity`` tokens; each task adds a few shorter ones, their sizes powers of two. Repeated
    rows are packed once each; extra columns are ignored; an empty table gives no rows. ``capacity``
    must be a power of two.

    A task needs memory for the tokens of ``group`` windows and of one batch of documents.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = SpacedTokenizer(vocabulary), end_id.to_bytes(ID_BYTES, "little")
        open_docs: dict[int, list] = {}  # id, tokens, and how many of them still lack a window
        task, rows = TaskContext.get().partitionId() << 40, []

        def lengths() -> Iterator[int]:
            number = 0
            for part in parts:
                for at in range(0, len(part), 200):
                    some = part[at : at + 200]
                    for doc_id, ids in zip(some["doc_id"], tokenizer.encode([text or "" for text in some["text"]])):
                        open_docs[number] = [doc_id, ids + end, len(ids) // ID_BYTES + 1]
                        yield len(ids) // ID_BYTES + 1
                        number += 1

        for window, pieces in enumerate(full_windows(lengths(), capacity, group)):
            offset = 0
            for number, start, length in pieces:
                doc_id, ids, waiting = open_docs[number]
                crc = zlib.crc32(ids[start * ID_BYTES : (start + length) * ID_BYTES])
                rows.append((doc_id, start, length, crc, len(ids) // ID_BYTES, task + window, offset))
                offset += length
                open_docs[number][2] = waiting - length
                if waiting == length:
                    del open_docs[number]
            if len(rows) > 10_000:
                yield _pieces(rows)
                rows = []
        yield _pieces(rows)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(pack, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                   "sequence_id long, offset long")


def _pieces(rows: list[tuple]) -> pd.DataFrame:
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pd.DataFrame(rows, columns=columns)


def spaced_vocabulary() -> str:
    """The 49k vocabulary without white space in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_windows_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into full windows of 2048 tokens."""
    return pack_windows(read_table(spark, folder, "documents"), spaced_vocabulary())
