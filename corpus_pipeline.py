"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on all that the one before it kept. Its
result is written as Parquet and read back for the next one, so a failed run can go on
from the last stage that ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import language, near_duplicates, packing, repeated_passages, source_mix
from salesflow.llm.storage import read_table, staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach: texts without letters,
    and texts of which less than a fifth is usual in the likeliest language."""
    judged = language.predict(docs, language.learn(docs), *COLUMNS)
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.2)).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id."""
    return near_duplicates.without_near_duplicates(docs).select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of fifty words that occur anywhere else; drop what is left empty."""
    cleaned = repeated_passages.without_repeats(docs, "lang", "source").where("n_removed < n_words")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents from the sources in the wanted proportions, in mixing order."""
    return source_mix.mix(docs).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("language", in_known_language),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder of input tables."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
