"""The text jobs over a folder of input tables; each takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import language, near_duplicates, packing, quality, repeated_passages, source_mix, suffix_model, token_counts, token_store, toxicity, vector_duplicates
from salesflow.llm.storage import read_table
from salesflow.llm.words import WORD_GAP
from salesflow.session import fresh_location

CONTEXT_TOKENS = 1024


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to a store and digest what is read back."""
    path = fresh_location(spark, "llm/token-store")
    token_store.write_store(read_table(spark, root, "documents"), path, _vocabulary())
    stored = token_store.read_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one model context."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), _vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix at one and a half times the corpus takes."""
    return source_mix.taken_words(read_table(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality counts and whether the rules keep it."""
    judged = quality.judge(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents"), _vocabulary(), capacity=2048)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language; a fifth of them is held out from learning."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out(5, 0))
    return language.predict(docs, language.learn(docs.where("NOT held_out")), "doc_id", "held_out")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus kept for evaluation."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score under a language model; a seventh is held out from learning."""
    docs = read_table(spark, root, "documents")
    scores = suffix_model.score_texts(docs, ~held_out(7, 2))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), size=4, similarity=0.8)


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its passages of 35 words that occur anywhere else."""
    cleaned = repeated_passages.without_repeats(read_table(spark, root, "documents"), passage=35)
    words = F.filter(F.split("text", WORD_GAP), lambda w: w != "")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9, and each one's number of links."""
    return vector_duplicates.linked_vectors(read_table(spark, root, "embeddings"), similarity=0.9)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic; a fifth of them is held out from learning."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.learn(docs, labels.where(~held_out(5, 0)))
    scores = toxicity.score(docs, model, "doc_id", held_out(5, 0).alias("held_out"))
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
