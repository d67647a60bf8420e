"""Personal data in texts: patterns, and a skip-chain random field for what the patterns miss."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
_OTHER = len(KINDS)  # label of a mention that is no personal data
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Whatever looks like an address or a written number is a mention that the field labels.
_MENTION = re.compile(
    r"(?<![^\s@<>,;:])[^\s@<>,;:]++@[^\s@<>,;:]+"
    r"|(?<![\w.-])[+(]{0,2}[0-9]+(?:(?:[-.]|\)[\x20-]?\(?|[\x20]\(?|\()[0-9]+)*(?![\w-])"
)
_TRACE = re.compile("[@0-9]")
_FEATURES = 1024
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All e-mail addresses, IP addresses, card and phone numbers that the patterns find.

    Sorted by start and kind. Matches of a kind never overlap; one that fails its check (parts of
    an IP address up to 255, 12 to 19 card digits with a right check digit, 9 to 15 phone digits)
    is dropped as a whole.
    """
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:  # from each @ outwards, which is linear also in texts without white space
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=_position)


def _position(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


@dataclass
class Mentions:
    """The mentions of a document as nodes of a graph, with what the patterns say about them."""

    spans: list[tuple[int, int]]
    features: list[list[int]]
    labels: np.ndarray  # the pattern's kind, or _OTHER
    following: np.ndarray  # pairs of neighbours in the text
    alike: np.ndarray  # pairs of distant mentions with the same content


def read_mentions(text: str, base: list[Span]) -> Mentions:
    """Find the mentions and link each to the next one, and to the next one with the same content.

    Equal content means the same digits, or the same address in any case. Linking only to the
    next such mention keeps the number of links below the number of mentions.
    """
    found = list(_MENTION.finditer(text))
    labels, next_base = np.full(len(found), _OTHER), 0
    features, last, alike = [], {}, []
    for i, m in enumerate(found):
        while next_base < len(base) and base[next_base][2] <= m.start():
            next_base += 1
        if next_base < len(base) and base[next_base][1] < m.end():
            labels[i] = KINDS.index(base[next_base][0])
        features.append(_describe(m[0]))
        content = m[0].lower() if "@" in m[0] else re.sub("[^0-9]", "", m[0])
        if content in last:
            alike.append((last[content], i))
        last[content] = i
    following = [(i, i + 1) for i in range(len(found) - 1)]
    pairs = [np.array(p, dtype=int).reshape(-1, 2) for p in (following, alike)]
    return Mentions([m.span() for m in found], features, labels, *pairs)


def _describe(mention: str) -> list[int]:
    """Hashed features of a mention's shape and checks; a leading plus is left out on purpose.

    The patterns require the plus, so a field that saw it could never go beyond them.
    """
    if "@" in mention:
        named = ["at", f"dotted {'.' in mention.partition('@')[2]}"]
    else:
        digits = re.sub("[^0-9]", "", mention)
        groups = [str(len(g)) for g in re.findall("[0-9]+", mention)]
        signs = "".join(sorted(set(re.sub("[0-9+]", "", mention))))
        parts = mention.split(".")
        octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
        checked = 12 <= len(digits) <= 19 and luhn(digits)
        named = [
            f"digits {min(len(digits), 20)}",
            f"groups {' '.join(groups[:8])}",
            f"signs {signs}",
            f"octets {octets}",
            f"checked {checked} {len(digits) >= 12}",
        ]
    return [zlib.crc32(n.encode()) % _FEATURES for n in named]


@dataclass
class MentionField:
    """Weights of the random field: features by label, and label pairs for both kinds of links."""

    unary: np.ndarray
    following: np.ndarray
    alike: np.ndarray

    def marginals(self, doc: Mentions, rounds: int = 20) -> np.ndarray:
        """Label probabilities of all mentions by loopy belief propagation.

        Mentions that a pattern found keep its label and pass it on to their neighbours.
        """
        own = np.array([self.unary[f].sum(axis=0) for f in doc.features])
        known = doc.labels != _OTHER
        own[known] = -50.0
        own[known, doc.labels[known]] = 0.0
        links = np.vstack([doc.following, doc.alike])
        weights = np.concatenate([np.repeat(w[None], len(p), 0) for w, p in ((self.following, doc.following), (self.alike, doc.alike))])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
        back = np.roll(np.arange(2 * len(links)), len(links))
        messages = np.zeros((2 * len(links), len(KINDS) + 1))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + weights, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1)[:, None]
            if not len(links) or np.abs(sent - messages).max() < 1e-4:
                break
            messages = (sent + messages) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])


def train_field(docs: list[Mentions], steps: int = 300, decay: float = 1e-3) -> MentionField:
    """Fit the field by pseudo-likelihood: each mention's label given its features and neighbours.

    Weights are drawn to zero, but those between mentions of equal content to agreement: texts
    that repeat a number are rare, and without them there is nothing to learn this from. A mention
    no pattern found, but with the content of one that a pattern did find, is no example.
    """
    n = len(KINDS) + 1
    field = MentionField(np.zeros((_FEATURES, n)), np.zeros((n, n)), 2.0 * np.eye(n))
    labels = np.concatenate([d.labels for d in docs]) if docs else np.zeros(0, int)
    if not len(labels):
        field.unary[:, _OTHER] = 1.0
        return field
    owner = np.repeat(np.arange(len(labels)), [len(f) for d in docs for f in d.features])
    feature = np.concatenate([f for d in docs for f in d.features])
    starts = np.cumsum([0] + [len(d.labels) for d in docs[:-1]])
    truth = np.eye(n)[labels]
    near = []  # for both kinds of links: how many neighbours of each label a mention has
    for name in ("following", "alike"):
        pairs = np.concatenate([getattr(d, name) + s for d, s in zip(docs, starts)])
        around = np.zeros((len(labels), n))
        np.add.at(around, pairs[:, 0], truth[pairs[:, 1]])
        np.add.at(around, pairs[:, 1], truth[pairs[:, 0]])
        near.append(around)
    unclear = (labels == _OTHER) & (near[1][:, :_OTHER].sum(axis=1) > 0)
    speed = [np.full_like(w, 1e-8) for w in (field.unary, field.following, field.alike)]
    for _ in range(steps):
        scores = near[0] @ field.following + near[1] @ field.alike
        np.add.at(scores, owner, field.unary[feature])
        off = truth - np.exp(scores - np.logaddexp.reduce(scores, axis=1)[:, None])
        off[unclear] = 0
        slope = np.zeros_like(field.unary)
        np.add.at(slope, feature, off[owner])
        pulls = [slope, *(a.T @ off for a in near)]
        weights = (field.unary, field.following, field.alike)
        for weight, pull, past, usual in zip(weights, pulls, speed, (0.0, 0.0, 2.0 * np.eye(n))):
            pull = pull / len(labels) - decay * (weight - usual)
            past += pull**2
            weight += 0.5 * pull / np.sqrt(past)
        for links in (field.following, field.alike):
            links[:] = (links + links.T) / 2
    return field


def learn_field(docs: DataFrame, id_col: str, text_col: str, fit_documents: int = 4000) -> MentionField:
    """Train on the mentions of about ``fit_documents`` documents with an @ or a digit, by a hash of the id."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").rlike("[@0-9]"))
    count = texts.count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    sample = texts.where(chance < fit_documents / max(count, 1))

    def snippets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [" , ".join(m[0] for m in _MENTION.finditer(t)) for t in part["text"]]
            yield pd.DataFrame({"mentions": found})

    rows = sample.mapInPandas(snippets, "mentions string").toPandas()["mentions"]
    return train_field([read_mentions(t, pattern_spans(t)) for t in sorted(rows) if t])


def find_spans(text: str, field: MentionField, certainty: float = 0.7) -> tuple[list[Span], list[Span]]:
    """Spans by pattern, and all spans with those that the field adds."""
    if not _TRACE.search(text):
        return [], []
    base = pattern_spans(text)
    doc = read_mentions(text, base)
    if (doc.labels != _OTHER).all():
        return base, base
    chances = field.marginals(doc)
    kinds = chances[:, :_OTHER].argmax(axis=1)
    sure = (doc.labels == _OTHER) & (chances[np.arange(len(kinds)), kinds] >= certainty)
    added = [(KINDS[kinds[i]], *doc.spans[i]) for i in np.nonzero(sure)[0]]
    return base, sorted([*base, *added], key=_position)


def find_personal_data(text: Column, spark: SparkSession, field: MentionField) -> Column:
    """Struct ``base, spans`` of a whole text: spans as ``kind:start:end`` in code points, end exclusive."""
    shared = spark.sparkContext.broadcast(vars(field))

    @F.pandas_udf("base array<string>, spans array<string>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local = MentionField(**shared.value)
        for part in texts:
            found = [find_spans(t or "", local) for t in part]
            shown = [[[f"{k}:{a}:{b}" for k, a, b in spans] for spans in both] for both in found]
            yield pd.DataFrame(shown, columns=["base", "spans"])

    return find(text)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document: ``doc_id, base, spans``. A null text counts as empty."""
    field = learn_field(docs, id_col, text_col)
    found = find_personal_data(F.col(text_col), docs.sparkSession, field).alias("found")
    return docs.select(F.col(id_col).alias("doc_id"), found).select("doc_id", "found.base", "found.spans")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: pattern matches by kind with their digest, and all spans.

    The counts and the digest cover what the patterns find; ``spans`` also has what the random
    field adds.
    """
    found = personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda span: F.substring_index(span, ":", 1))
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(F.array_join("base", ","), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, F.array_join("spans", ",").alias("spans"))
