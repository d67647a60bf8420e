"""The whole way from raw documents to training sequences, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
from lakesync.llm.packing import default_vocabulary
from tokenizers import Tokenizer

WORDS = {"en": "the of and river stone light garden answer open morning", "de": "der und Haus nicht Morgen Garten offen Antwort Licht Fluss"}


def test_sequences_decode_to_the_texts_of_the_mix(spark, tmp_path):
    r = random.Random(5)
    texts = [" ".join(f"{w}{r.choice(['', 'e', 'er', 'en'])}" for w in r.choices(WORDS[lang].split(), k=r.randint(40, 400)))
             for lang in ("en", "de") * 60]
    texts += [texts[0]] * 5 + [" ".join(r.choices(WORDS["en"].split(), k=5000))]
    rows = [(i, t, "en" if i % 2 == 0 else "de", ["a", "b"][i % 3 == 0]) for i, t in enumerate(texts)]
    rows += [(900, None, None, "a"), (901, "12 34", None, None), (902, "", "en", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    sequences, documents = defaultdict(list), defaultdict(dict)
    for p in pieces:
        assert len(p["token_ids"]) == p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        assert documents[p["doc_id"]].setdefault(p["piece"], p["token_ids"]) == p["token_ids"]
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    tokenizer = Tokenizer.from_file(default_vocabulary())
    given = {row[0]: row[1] for row in rows}
    for doc_id, parts in documents.items():
        ids = [i for piece in sorted(parts) for i in parts[piece]]
        assert ids[-1] == 2 and tokenizer.decode(ids[:-1], skip_special_tokens=False) == given[doc_id]
    # Texts without letters are gone, and of equal texts only the one with the largest id is left.
    assert not {900, 901, 902} & documents.keys()
    assert documents.keys() & {i for i, t in given.items() if t == texts[0]} <= {124}
    assert max(Counter((p["doc_id"], p["piece"]) for p in pieces).values()) <= 3
    assert len(documents) > 60
