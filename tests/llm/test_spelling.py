"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesflow.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _by_hand(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {w: min((-words[v], v) for v in near[w])[1] for w in words if near[w] and max(words[v] for v in near[w]) >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_all_pairs(spark):
    # Made-up words from few letters, so that many are near each other.
    rng = random.Random(5)
    words = ["".join(rng.choices("abeÉéß", k=rng.randint(3, 7))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(250)], k=300)) for _ in range(20)]
    texts += [None, "", "12 ..", "long" * 2000 + " " + "long" * 1999 + "lon", "Table tables,TABLE×table tables tables"] * 3
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumns({"word": F.lit(1), "n": F.lit("?")})
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == _by_hand(texts)
    crowded = spelling.near_words(spelling.count_words(docs).where("n >= 3"), block_letters=40)
    plain = spelling.near_words(spelling.count_words(docs).where("n >= 3"))
    assert sorted(crowded.collect()) == sorted(plain.collect())


def test_long_chains_of_forms_and_no_words(spark):
    # Each word is one letter from the next, which is twice as frequent.
    words = ["aaaaaaaaaa"[:10 - k] + "b" * k for k in range(10)]
    docs = spark.createDataFrame([(" ".join([w] * (3 << k)),) for k, w in enumerate(words)], "text string")
    assert {r.root for r in spelling.spelling_variants(docs).collect()} == {words[-1]}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, least_ratio=1)
