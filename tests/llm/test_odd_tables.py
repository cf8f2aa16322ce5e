"""Few distinct vectors, sources without words, and very long texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from salesflow.llm import quality, source_mix
from salesflow.llm.vector_duplicates import learn_tables, linked_vectors


def test_one_vector_many_times(spark):
    one = np.array([[0.6, 0.8, 0.0, 0.0]])
    tables = learn_tables(one, 1, 0.9)
    assert len(set(tables.keys(np.vstack((one, -one)))[:, 0])) == 1
    rows = [(k, [0.6, 0.8, 0.0]) for k in range(5)] + [(9, [0.0, 0.0, 1.0]), (10, None)]
    got = {tuple(r) for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {(k, 4, 0, k == 0) for k in range(5)} | {(9, 0, 9, True), (10, 0, 10, True)}


def test_mix_passes_over_a_source_without_words(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", "en", "s", 5), (2, " ", "en", "t", 1), (3, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in source_mix.mix(docs).collect()} == {1}


def test_long_texts_are_counted_like_short_ones(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 400))) for _ in range(20)] + [None, "x " * 40]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert sorted(quality.text_measures(docs).collect()) == sorted(quality.text_measures(docs, packed_words=30).collect())
    # Different words all through: nothing repeats, however long the text.
    long = spark.range(1).select(F.lit(1).alias("doc_id"), F.array_join(F.sequence(F.lit(1), F.lit(1_500_000)), " ").alias("text"),
                                 F.lit("en").alias("lang"), F.lit("s").alias("source"))
    assert quality.text_measures(long).first().n_repeat_words == 0
