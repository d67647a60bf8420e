"""Packing into full windows: an exact round trip of all tokens, and what the differencing saves."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from lakesync.llm.windows import SpacedTokenizer, difference, full_windows, is_plain, level, pack_windows, spaced_vocabulary

SCHEMA = "doc_id long, text string, length string, offset string"


def made_up_texts() -> list[str | None]:
    r = random.Random(12)
    signs = ["word", "Word,", "don't", "É", "é", "Σ", "́x", " ", "  ", "\n", "\t", "\xa0", " ", "\x1f", "12", "3.5", "日本", "<|endoftext|>", "\U0001f600", "..", "'s"]
    texts = ["".join(r.choice(signs) + r.choice(["", " "]) for _ in range(r.randint(0, 900))) for _ in range(150)]
    return [*texts, None, "", " \n ", " " * 1_000_000, "long " * 30_000, "x" * 50_000, texts[3], texts[3]]


def test_windows_restore_all_tokens(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, "no id", "", ""), (5, texts[5], "", "")]
    tokenizer = Tokenizer.from_file(spaced_vocabulary())
    tokens = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t, *_ in rows}
    pieces = pack_windows(spark.createDataFrame(rows, SCHEMA).repartition(3), spaced_vocabulary()).collect()
    windows, covered = defaultdict(list), Counter()
    for p in pieces:
        ids = tokens[p["doc_id"]]
        assert p["doc_tokens"] == len(ids)
        assert zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) == p["ids_crc32"]
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
        covered.update((p["doc_id"], p["start"] + i) for i in range(p["length"]))
    repeats = Counter(i for i, *_ in rows)
    assert covered == Counter({(i, n): repeats[i] for i, ids in tokens.items() for n in range(len(ids))})
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 2048 or end & (end - 1) == 0
    assert len(windows) <= sum(len(tokens[i]) * n for i, n in repeats.items()) / 2048 + 3 * 11


def test_differencing_keeps_documents_together():
    """Few tokens leave their document, far fewer than when documents are laid end to end."""
    r = random.Random(1)
    lengths = [min(2000, int(r.lognormvariate(6, 0.8)) + 1) for _ in range(3000)]
    pieces = [p for window in full_windows(iter(lengths), 2048, 64) for p in window]
    main = defaultdict(int)
    for doc, _, n in pieces:
        main[doc] = max(main[doc], n)
    assert sum(n for _, _, n in pieces) == sum(lengths)
    moved = 1 - sum(main.values()) / sum(lengths)
    laid, end = 0, 0
    for n in lengths:
        first = min(n, 2048 - end % 2048)
        laid, end = laid + min(first, n - first), end + n
    assert moved < 0.03 < 0.08 < laid / sum(lengths)


def test_opposing_imbalances_cancel_out():
    windows = difference([(i, 0, n) for i, n in enumerate([8, 7, 6, 5, 4])], 2)
    assert sorted(n for n, _ in windows) == [14, 16]  # the known result of differencing these five
    levelled = level(windows, 15)
    assert [sum(n for _, _, n in w) for w in levelled] == [15, 15]


def test_frequent_parts_are_forgotten_without_harm(monkeypatch):
    monkeypatch.setattr("lakesync.llm.windows.CACHE_BYTES", 10)
    tokenizer = SpacedTokenizer(spaced_vocabulary())
    assert tokenizer.encode(["one two", "one"])[1] == tokenizer.encode(["one"])[0]


def test_plain_texts_skip_the_slow_encoder_and_get_the_same_ids():
    """Made-up texts of every plain character and of pieces of the vocabulary's own tokens."""
    r = random.Random(5)
    exact, tokenizer = Tokenizer.from_file(spaced_vocabulary()), SpacedTokenizer(spaced_vocabulary())
    signs = [c for c in map(chr, range(0x2028)) if is_plain(c)]
    tokens = [t.removesuffix("</w>") for t in exact.get_vocab() if t.isascii() and "|" not in t]
    texts = ["".join(signs), " ".join(signs), "İstanbul Ⱥ ǅ ŉ", "", " \n"]
    texts += ["".join(r.choice(signs) for _ in range(200)).replace("<|", "<") for _ in range(300)]
    texts += [" ".join(r.choice(tokens) + r.choice(tokens)[:3] + r.choice(tokens) for _ in range(200)) for _ in range(300)]
    ids = [np.array(exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert tokenizer.encode(texts) == ids and "exact" not in vars(tokenizer)


def test_no_documents_give_no_windows(spark):
    assert pack_windows(spark.createDataFrame([], SCHEMA), spaced_vocabulary()).count() == 0
