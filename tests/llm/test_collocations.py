"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from lakesync.llm import collocations as module
from lakesync.llm.collocations import collocations, count_chunk

SCHEMA = "text string, lang string, words int, phrase string, f string, score string"


def expected(rows: list[tuple], min_count: int, longest: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    found = {}
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    for (lang, *words), a in candidates.items():
        cuts = [(1_000_000 * a * a // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang, *words] = (lang, " ".join(words), a, f[lang, *words[:k]], f[lang, *words[k:]], n[lang], score)
    for (lang, *words), longer in candidates.items():
        for m in range(2, len(words)):
            for i in range(len(words) - m + 1):
                part = (lang, *words[i : i + m])
                if part in found and 100 * longer >= 50 * f[part]:
                    del found[part]
    out = []
    for lang in n:
        mine = sorted((p for p in found.values() if p[0] == lang), key=lambda p: (-p[6], -p[2], p[1].encode()))
        out += [(p[0], rank, *p[1:]) for rank, p in enumerate(mine[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r, out = random.Random(13), []
    signs = [" "] * 30 + ["  ", "\t", ". ", ", ", "\n", "! ", "\xa0", "\x1f "]
    for i in range(400):
        words = r.choices(["new", "New", "york", "city", "of", "the", "É", "é", "日本", "a.b", "x" * r.randint(1, 30)], [5, 2, 6, 4, 9, 9, 1, 1, 2, 1, 6], k=r.randint(0, 60))
        text = "".join(w + r.choice(signs) + ("york " if w == "new" else "") for w in words)
        out.append((text, r.choice(["en", "en", "en", "de", None, "und"]), 1, "p", "f", "s"))
    return [*out, (None, "en", 1, "p", "f", "s"), ("", None, 1, "p", "f", "s"), ("of the new york " * 20_000, "de", 1, "p", "f", "s"),
            *[("Rare words stay together here", "fr", 1, "p", "f", "s")] * 30]


@pytest.mark.parametrize("min_count,longest,top,sample", [(10, 3, 2000, 16), (3, 4, 20, 2), (2, 2, 2000, 1000)])
def test_collocations_agree_with_a_plain_count(spark, rows, min_count, longest, top, sample):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = sorted(map(tuple, collocations(docs, min_count, longest, top, sample).collect()))
    assert found == expected(rows, min_count, longest, top)


def test_scores_are_exact_beyond_64_bits(spark):
    from lakesync.llm.collocations import best_cuts

    a, l, r = 7_999_999_999_993, 8_000_000_000_009, 9_000_000_000_011
    counts = [("en", 2, "p q", a, 0), ("en", 1, "p", l, 0), ("en", 1, "q", r, 0)]
    found = best_cuts(spark.createDataFrame(counts, "lang string, words int, phrase string, f long, slot long")).first()
    assert found["score"] == 1_000_000 * a * a // (l * r)


def test_counting_does_not_hold_every_word_at_once():
    texts = ["some words make one text " * 200] * 300
    tracemalloc.start()
    try:
        _, _, total, _ = next(count_chunk(texts, 1, 2, np.zeros(1, np.uint64), None))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total[0] == 300_000 and peak < 30 * 300_000


def test_phrases_of_the_longest_kind_need_no_further_pass(spark, monkeypatch):
    """Words, pairs and triples take a pass each when nothing is proposed; triples make nothing else possible."""
    passes, count = [], module.count_hashes
    monkeypatch.setattr(module, "count_hashes", lambda *args: passes.append(1) or count(*args))
    texts = spark.createDataFrame([("en", "one two three")] * 10, "lang string, text string")
    found = module.frequent_phrases(texts, 10, 3, np.zeros(1 << (module.SLOT_BITS - 6), np.uint64))
    assert found.where("words > 0").count() == 6 and len(passes) == 3


def test_no_documents_give_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
