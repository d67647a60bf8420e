"""Language identification: known words first, character n-grams for the rest."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.common import held_out, read_table
from lakesync.session import staged

# Runs of letters and of signs like ½ and ², which are not letters.
_LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


def count_words(text: str) -> Counter:
    """Occurrences of each word, a run of letters, in small letters."""
    words = Counter(_LETTERS.findall(text.lower()))
    for mixed in [word for word in words if not word.isalpha()]:
        count = words.pop(mixed)
        for word in "".join(c if c.isalpha() else " " for c in mixed).split():
            words[word] += count
    return words


@dataclass
class LanguageModel:
    """Log frequencies per language: of words, and of character n-grams for words it doesn't know.

    ``words`` and ``grams`` give the row in their score table, which has a column per language.
    The last row of ``gram_scores`` stands for characters never seen.
    """

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray
    longest: int

    def _back_off(self, word: str) -> list[int]:
        """For each place of an unknown word, the longest known n-gram from there on."""
        text, rows = f"^{word}$", []
        for i in range(len(text) - 1):
            for n in range(self.longest, 0, -1):
                if (row := self.grams.get(text[i : i + n])) is not None:
                    break
            rows.append(-1 if row is None else row)
        return rows

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability among the known ones."""
        words = count_words(text or "")
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        known, known_counts, rows, shares = [], [], [], []
        for word, count in words.items():
            if (row := self.words.get(word)) is not None:
                known.append(row)
                known_counts.append(count)
            else:  # such a word counts with the mean score of its n-grams
                found = self._back_off(word)
                rows += found
                shares += [count / len(found)] * len(found)
        scores = np.zeros(len(self.languages))
        if known:
            scores += np.array(known_counts) @ self.word_scores[known]
        if rows:
            scores += np.array(shares) @ self.gram_scores[rows]
        odds = np.exp(scores - scores.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    fit_documents: int = 2000,
    min_count: int = 3,
    longest_gram: int = 4,
) -> LanguageModel:
    """Learn from about ``fit_documents`` labelled documents per language, chosen by a hash of the id.

    Words and n-grams seen fewer than ``min_count`` times in a language are left out; shorter
    n-grams stand in for them. Counting runs on the cluster, and what comes back is bounded by the
    size of the sample.
    """
    labelled = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    share = labelled.groupBy("lang").agg((F.lit(float(fit_documents)) / F.count("*")).alias("share")).collect()
    picked = F.lit(False)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    for row in share:
        picked = picked | ((F.col("lang") == row["lang"]) & (chance < row["share"]))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = staged(labelled.where(picked).select("lang", words.alias("term")).groupBy("lang", "term").count(), "words")
    grams = F.expr(
        f"""explode(flatten(transform(sequence(1, least({longest_gram}, length(word))),
            n -> transform(sequence(1, length(word) - n + 1), i -> substring(word, i, n)))))"""
    )
    bounded = counts.select("lang", "count", F.concat(F.lit("^"), "term", F.lit("$")).alias("word"))
    gram_counts = bounded.select("lang", "count", grams.alias("term")).groupBy("lang", "term").agg(F.sum("count").alias("count"))
    totals = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("count").alias("total")).collect()}
    often = F.col("count") >= min_count
    return build_language_model(totals, counts.where(often).toPandas(), gram_counts.where(often).toPandas(), longest_gram)


def build_language_model(
    totals: dict[str, int], words: pd.DataFrame, grams: pd.DataFrame, longest_gram: int
) -> LanguageModel:
    """Turn counts per language (``lang, term, count``) and numbers of words into smoothed log frequencies."""
    languages = sorted(totals)
    size = np.array([totals[lang] for lang in languages], dtype=float) + 1

    def scores(counts: pd.DataFrame) -> tuple[dict[str, int], np.ndarray]:
        terms, places = pd.factorize(counts["term"], sort=True)[::-1]
        table = np.full((len(terms) + 1, len(languages)), 0.5)
        np.add.at(table, (places, pd.Categorical(counts["lang"], languages).codes), counts["count"].to_numpy(float))
        return {term: i for i, term in enumerate(terms)}, np.log(table / size)

    return LanguageModel(languages, *scores(words), *scores(grams), longest_gram)


def detect_language(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score`` of a whole text; ``und`` with score 0 if it is null or has no letter."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local = LanguageModel(**shared.value)
        for part in texts:
            yield pd.DataFrame([local.predict(t) for t in part], columns=["lang_pred", "score"])

    return detect(text)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    The model learns from the documents that are not held out. Without any labelled document,
    every language is undetermined.
    """
    model = train_language_model(docs.where(~held_out(F.col(id_col))), text_col, lang_col, id_col)
    found = detect_language(F.col(text_col), docs.sparkSession, model)
    return docs.select(
        F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), found.alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")


def drop_undetermined(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Keep the documents whose language can be told, with all their columns.

    Where the corpus has no labelled document at all, nothing can be learned; then texts with a
    letter stay.
    """
    model = train_language_model(docs.where(~held_out(F.col(id_col))), text_col, lang_col, id_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = detect_language(F.col(text_col), docs.sparkSession, model)
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where(F.col("found.lang_pred") != UNDETERMINED).select("row.*")


def identify_languages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents."""
    return identify_languages(read_table(spark, folder, "documents"))
