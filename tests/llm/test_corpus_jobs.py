"""Corpus jobs against brute force, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import hashlib
import json
import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesync.llm import (
    exact_dedup,
    language_id,
    mixing,
    neighbours,
    packing,
    personal_data,
    quality,
    simhash,
    token_counts,
    web_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, key long, size string, row string, part int"
SYLLABLES = {"en": "th er ing on the and", "de": "sch ung ein ver ich der"}


def made_up_text(random_words: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(random_words.choices(parts, k=random_words.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, nulls, odd texts, a very long one, and clashing extra columns."""
    r = random.Random(4)
    texts = [(made_up_text(r, lang, r.randint(20, 300)), lang) for lang in ("en", "de") * 60]
    texts += [texts[0]] * 40 + [(texts[1][0] + " end", "de"), (texts[2][0].upper(), "en")]
    texts += [(None, None), ("", "en"), (" \t\n", None), ("12 34 %%", "de"), ("x" * 30_000, "en"), (made_up_text(r, "en", 20_000), "en")]
    out = [(i, t, lang, ["a", "b", None][i % 3] if i % 2 else "hot", 1, "s", "r", 2) for i, (t, lang) in enumerate(texts)]
    return [*out, (None, "no id", "en", "a", 1, "s", "r", 2), out[5], out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def vocabulary():
    return packing.default_vocabulary()


def test_exact_duplicates_group_equal_texts(docs, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), i == keep, digest) for i in ids)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs, bucket_keys=7).collect())) == expected
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r["text"] or "") for r in kept.collect()) == Counter(list(groups))


def test_only_overfull_buckets_are_split(spark):
    # Made-up keys: many share their leading bits, the others are spread evenly.
    r = random.Random(3)
    crowded, spread = {r.getrandbits(50) for _ in range(200)}, {r.getrandbits(64) for _ in range(200)}
    keys = spark.createDataFrame([(k - (1 << 64) if k >> 63 else k,) for k in crowded | spread], "key long")
    directory = exact_dedup.build_directory(keys, 20)
    found = exact_dedup.find_bucket(keys, directory).join(directory.select("bucket", "depth").distinct(), "bucket").collect()
    assert len(found) == len(crowded | spread)
    members = defaultdict(set)
    for row in found:
        members[row["bucket"], row["depth"]].add(row["key"] & ((1 << 64) - 1))
    assert max(map(len, members.values())) <= 20
    assert len({depth for _, depth in members}) > 2
    for (_, depth), bucket in members.items():
        prefix = {key >> (64 - depth) for key in bucket}
        assert len(prefix) == 1
        # Its parent was too full.
        if depth > 4:
            assert sum(key >> (65 - depth) == min(prefix) >> 1 for key in crowded | spread) > 20


def test_index_of_no_documents(docs):
    assert exact_dedup.exact_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("max_bits,blocks,levels", [(2, None, 8), (2, 1, 3), (3, 2, 3), (0, None, 4)])
def test_vantage_point_trees_find_all_close_codes(spark, max_bits, blocks, levels):
    r = random.Random(max_bits)
    codes = {r.getrandbits(64) for _ in range(60)}
    for code in list(codes):
        codes |= {code ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for _ in range(4)}
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    found = simhash.similar_codes(spark.createDataFrame([(c,) for c in signed], "code long"), max_bits, blocks, levels)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits}
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_near_duplicates_link_groups(docs, rows):
    codes = {(row[0], row[1]): simhash.fingerprint(row[1], 3) for row in rows}
    group = {code: code for code in codes.values()}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    least = {}
    for (doc_id, _), code in codes.items():
        if doc_id is not None:
            least[group[code]] = min(doc_id, least.get(group[code], doc_id))
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == len({row[0] for row in rows})
    for (doc_id, _), code in codes.items():
        assert int(found[doc_id]["fingerprint"], 16) == code & ((1 << 64) - 1)
        assert found[doc_id]["component_id"] == least.get(group[code])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*least.values(), None}


def test_long_chains_form_one_group(spark):
    from lakesync.llm.common import components

    chain = list(range(0, 60))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), (100, 101), (101, 102), (102, 100)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100, 102: 100}


def test_mix_meets_targets(spark):
    r = random.Random(2)
    rows = [(i, "w " * int(r.lognormvariate(4, 1)), s) for i, s in enumerate(["hot"] * 900 + ["a"] * 400 + ["b"] * 300 + [None] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows)
    assert all(m["copies"] in (0, 1, 2, 3) and m["taken"] == m["copies"] * m["size"] for m in mix)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for m in mix:
        size[m["source"]] += m["size"]
        taken[m["source"]] += m["taken"]
        target[m["source"]] = m["target"]
    total = sum(size.values())
    assert math.isclose(sum(target.values()), total)
    assert target[None] == 3 * size[None]  # weighs 5 like "a", but is too small
    assert math.isclose(target["hot"] * 2, target["b"] * 1) or target["b"] == 3 * size["b"]
    for source, words in taken.items():
        assert abs(words / target[source] - 1) < 0.02
    assert Counter(mix) == Counter(mixing.mix_sources(docs.repartition(7)).collect())


def test_mix_repeats_documents_with_all_columns(docs):
    copies = {(m["doc_id"], m["size"]): m["copies"] for m in mixing.mix_sources(docs).collect()}
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    counts = Counter(r["doc_id"] for r in mixed.collect())
    repeated = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    assert counts == Counter({i: n * repeated[i] for (i, _), n in copies.items() if n})


def test_packing_restores_all_tokens(docs, rows, vocabulary):
    encoder = Tokenizer.from_file(vocabulary)
    tokens = {row[0]: encoder.encode(row[1] or "", add_special_tokens=False).ids + [2] for row in rows}
    pieces = packing.pack_documents(docs, vocabulary, capacity=256).collect()
    repeats = Counter(row[0] for row in rows)
    used = defaultdict(list)
    for p in pieces:
        ids = np.array(tokens[p["doc_id"]][p["start"] : p["start"] + p["length"]], dtype="<u4")
        assert len(ids) == p["length"] and zlib.crc32(ids.tobytes()) == p["ids_crc32"]
        assert p["length"] == 256 or p["piece"] == 0
        used[p["sequence_id"]].append((p["offset"], p["length"]))
    total = sum(len(tokens[i]) * n for i, n in repeats.items())
    assert sum(p["length"] for p in pieces) == total
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(used) <= math.ceil(total / 256) * 1.03 + 1


def test_language_of_held_out_documents(docs, spark):
    found = language_id.identify_languages(docs).join(docs.select("doc_id", "text", "lang"), "doc_id").collect()
    assert any(r["held_out"] for r in found)
    for r in found:
        assert 0 <= r["score"] <= 1
        if not any(c.isalpha() for c in r["text"] or ""):
            assert r["lang_pred"] == "und"
        elif r["held_out"] and len(set(r["text"])) > 3:
            assert r["lang_pred"] == r["lang"]
    assert language_id.drop_undetermined(docs).columns == docs.columns


def test_quality_of_held_out_documents(spark):
    r = random.Random(3)
    rows = [(i, made_up_text(r, "en", 80) if i % 3 else "$$$ " + " ".join([r.choice("xyz") * 3] * 60)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(7, None), (None, 1)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == 602 and all(0 <= f["score"] <= 1 for f in found)
    judged = [f["predicted"] == int(f["doc_id"] % 3 > 0) for f in found if f["held_out"] and f["doc_id"] < 600]
    assert len(judged) > 100 and np.mean(judged) > 0.98
    unlabelled = quality.score_quality(docs, labels.limit(0)).collect()
    assert {f["score"] for f in unlabelled} == {0.5}


def test_neighbours_against_brute_force(spark):
    r = np.random.default_rng(5)
    centres = r.standard_normal((8, 12))
    vectors = centres[r.integers(0, 8, 3000)] + 0.3 * r.standard_normal((3000, 12))
    vectors[100:900] = vectors[40]  # one frequent vector, with many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [None] * 12), (5080, [1.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for n in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, cell_rows=200).orderBy("rank").collect():
        found[n["query_id"]].append((n["vec_id"], n["score"]))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, answers in found.items():
        scores = np.round(vectors @ vectors[query], 9)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        hits += len({i for i, _ in answers} & set(best))
        assert len(answers) == 10 and all(math.isclose(s, vectors[i] @ vectors[query], abs_tol=1e-9) for i, s in answers)
    assert hits >= 0.95 * 10 * len(found)


def test_personal_data_patterns_and_additions(spark):
    # All personal data here is made up.
    text = "mail a.b@x.example.com, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, +1 (476) 555-5473 é. or 1 476 555 5473"
    found = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("email", "a.b@x.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (476) 555-5473"),
    ]
    r = random.Random(6)
    number = lambda: f"+1 ({r.randint(200, 999)}) 555-{r.randint(1000, 9999)}"
    rows = [(i, f"call {number()} in {r.randint(1990, 2030)}, pay {r.randint(1, 999)}") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, text), (901, None), (902, "")], "doc_id long, text string")
    spans = {p["doc_id"]: (p["base"], p["spans"]) for p in personal_data.personal_data(docs).collect()}
    assert spans[901] == spans[902] == ([], [])
    base, every = spans[900]
    added = [s.split(":") for s in every if s not in base]
    assert set(base) < set(every) and ("phone", "1 476 555 5473") in {(k, text[int(a) : int(b)]) for k, a, b in added}


def best_split(text: str, pieces: dict[str, float]) -> tuple[int, float]:
    """Tokens and score of the best of all splits, in exact fractions."""
    lowest = min(map(Fraction, pieces.values())) - 10
    best = [{False: (Fraction(0), 0)}]  # by whether the last character is unknown: score, minus tokens
    for end in range(1, len(text) + 1):
        ways = defaultdict(list)
        for start in range(end):
            for unknown, (score, tokens) in best[start].items():
                if (piece := text[start:end]) in pieces:
                    ways[False].append((score + Fraction(pieces[piece]), tokens - 1))
                elif end - start == 1:
                    ways[True].append((score + lowest, tokens - (not unknown)))
        best.append({unknown: max(found) for unknown, found in ways.items()})
    score, tokens = max(best[-1].values())
    return -tokens, float(score)


def test_token_counts_are_those_of_the_best_split(spark):
    r = random.Random(1)
    signs = "ab  \n.éß語\U0001f600"
    pieces = {"".join(r.choices(signs, k=r.choice([1, 2, 2, 3, 4]))): -r.choice([2.5, 3.0, 1.1, 4.7]) for _ in range(60)}
    pieces = {p: s for p, s in pieces.items() if p not in ("é", "語", "b")}
    texts = ["".join(r.choices(signs, k=r.randint(1, 40))) for _ in range(800)]
    table = spark.createDataFrame([*pieces.items(), ("", -0.1), (None, -1.0), ("a b", float("nan")), ("éé", float("inf"))], "piece string, score double")
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (0, texts[0]), (902, "ab" * 100_000)], "doc_id long, text string")
    found = token_counts.count_tokens(docs.withColumn("score", F.lit("s")).withColumn("n_tokens", F.lit("n")), table)
    rows = {c["doc_id"]: (c["n_tokens"], c["score"]) for c in found.collect()}
    assert rows.pop(900) == (None, None) and rows.pop(901) == (0, 0.0) and rows.pop(902)[0] > 1000
    assert found.count() == len(texts) + 4
    assert rows == {i: best_split(text, pieces) for i, text in enumerate(texts)}
    assert token_counts.UnigramCounter({}).count("two words") == (1, -90.0)


def test_ids_of_special_tokens_and_very_long_texts(vocabulary):
    exact, encoder = Tokenizer.from_file(vocabulary), packing.ByteEncoder(vocabulary)
    special = [token["content"] for token in json.loads(exact.to_str())["added_tokens"]]
    for text in [f"a {special[0]} b{special[-1]}{special[0]}", " " * 190_000, " " * 1_000_000 + "x", "x" * 190_000, "\n \n" * 60_000]:
        assert encoder.encode(text) == exact.encode(text, add_special_tokens=False).ids


def test_signs_that_are_no_letters_tell_no_language():
    model = language_id.build_language_model({"en": 2}, pd.DataFrame({"lang": ["en"], "term": ["a"], "count": [2]}),
                                             pd.DataFrame({"lang": ["en"], "term": ["a"], "count": [2]}), 4)
    assert [model.predict(t)[0] for t in ("½ ² 3", "Ⅷ", "_", "", None, "a½")] == ["und"] * 5 + ["en"]


def test_neighbours_with_equal_scores_are_those_with_smaller_ids(spark):
    r = np.random.default_rng(8)
    vectors = r.integers(0, 2, (900, 10)).astype(float)
    vectors[:, 0] = 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for n in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7).orderBy("rank").collect():
        found[n["query_id"]].append(n["vec_id"])
    for query in range(0, 900, 20):
        order = np.lexsort((np.arange(900), -(vectors @ vectors[query])))
        assert found[query] == [i for i in order if i != query][:7]


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="page home">
<header><a href="/">Site</a></header><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>
{open}<h1>Head &amp; {n}</h1><p>First   <b>bold</b><br>line {n}<p>Second &eacute; {n}{close}
<div class="comments"><p>Nice post {n}</div><div id="cookie-notice">We use cookies</div><footer>&copy; {n}</footer>"""


def test_web_text_is_the_article(spark):
    shapes = {"a": ("<article>", "</article>"), "b": ('<div class="story">', "</div><p>Print this page</p>")}
    rows = [(i, f"https://{host}.example.com/{i}", PAGE.format(open=o, close=c, n=i)) for i in range(20) for host, (o, c) in shapes.items()]
    rows += [(100, None, None), (101, "no host", "plain &lt;text&gt; <"), (102, "https://a.example.com/", ""), (None, None, "<p>")]
    found = web_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    for page in found:
        if page["page_id"] is not None and page["page_id"] < 100:
            n = page["page_id"]
            assert page["text"] == f"Head & {n}\nFirst bold line {n}\nSecond é {n}"
        assert page["n_chars"] == len(page["text"])
    assert {p["page_id"]: p["text"] for p in found}[101] == "plain <text> <"


def test_web_text_of_mixed_layouts_and_odd_names(spark):
    """One made-up host has pages with and without an article element, and a long notice on each."""
    notice = "<div class=box><p>" + "The same long notice stands on every page. " * 10 + "</p></div>"
    story = '<div class="share-price">Up {n} %</div><p>Text {n}<span class="ad">Buy <b>now</b></span> goes on<button>Like</button></p><ul id="search-results"><li>Hit {n}</ul>'
    story += '<p>Last {n}<ins class="advert">Sale</ins></p><div class="share-buttons">Post it</div><div class="related-video"><a href=1>More</a></div>'
    pages = [(i, "https://a.example.com/", notice + (f"<article>{story}</article>" if i % 2 else f"<div class=story>{story}</div>").format(n=i)) for i in range(20)]
    for page in web_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect():
        n = page["page_id"]
        assert page["text"] == f"Up {n} %\nText {n} goes on\nHit {n}\nLast {n}"


def test_wrappers_mark_optional_and_repeated_parts():
    one, two = (web_text.page_wrapper(web_text.read_slots(p)) for p in ("<ul><li>a<li>b</ul><p>x</p>", "<ul><li>a</ul><h2>t</h2><p>y</p>"))
    merged = web_text.align(one, two)
    assert [(p.key, p.optional) for p in merged] == [("ul", False), ("h2", True), ("p", False)]
    assert merged[0].parts[0].repeated and merged[2].parts[0].text is None
    assert web_text._load(json.loads(json.dumps(web_text._dump(merged)))) == merged


def test_empty_tables_give_empty_results(spark, vocabulary):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pieces = spark.createDataFrame([("a", -1.0)], "piece string, score double")
    results = [
        exact_dedup.exact_duplicates(docs),
        exact_dedup.drop_exact_duplicates(docs),
        simhash.near_duplicates(docs),
        simhash.drop_near_duplicates(docs),
        mixing.mix_sources(docs),
        mixing.apply_mix(docs),
        packing.pack_documents(docs, vocabulary),
        language_id.identify_languages(docs),
        language_id.drop_undetermined(docs),
        quality.score_quality(docs, labels),
        personal_data.personal_data(docs),
        token_counts.count_tokens(docs, pieces),
        web_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
        neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
