"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.llm.exact_dedup import drop_exact_duplicates
from lakesync.llm.language_id import drop_undetermined
from lakesync.llm.mixing import apply_mix
from lakesync.llm.packing import default_vocabulary, pack_documents
from lakesync.llm.simhash import drop_near_duplicates
from lakesync.session import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return drop_undetermined(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_unlike_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their shares."""
    return apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and place it, token ids included, in sequences of 1024 tokens."""
    return pack_documents(docs, default_vocabulary(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_unlike_texts),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
