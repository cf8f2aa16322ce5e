"""Toxicity: held-out accuracy on made-up documents, offending sentences, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesflow.llm import toxicity

LABELS = "doc_id long, toxic int"
DOCS = "doc_id long, text string"


def test_labels_of_documents_locate_sentences(spark):
    # Made-up texts; "grumbl..." stands for offensive words.
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeionrst", k=rng.randint(3, 8))) for _ in range(300)]
    docs, toxic = [], []
    for doc_id in range(1500):
        sentences = [rng.choices(plain, k=rng.randint(3, 9)) for _ in range(rng.randint(1, 12))]
        toxic.append(int(rng.random() < 0.15))
        if toxic[-1]:
            rng.choice(sentences)[1] = "Grumbl" + rng.choice(plain)
        docs.append((doc_id, ". ".join(" ".join(s) for s in sentences) + "."))
    frame = spark.createDataFrame(docs, DOCS)
    labels = spark.createDataFrame([(d, t) for d, t in enumerate(toxic) if d % 5], LABELS)
    model = toxicity.learn(frame, labels)
    found = {r.doc_id: r for r in toxicity.score(frame, model).where("doc_id % 5 = 0").collect()}
    right = sum((r.score >= 0.5) == bool(toxic[d]) for d, r in found.items())
    assert right >= 0.98 * len(found)
    for doc_id, row in found.items():
        if toxic[doc_id] and row.score >= 0.5:
            text = docs[doc_id][1]
            assert all("Grumbl" in text[s.start:s.start + s.length] for s in row.offending) and row.offending


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "Foul foul."), (2, ""), (3, "Fine."), (3, "Fine."), (4, "foul " * 5000)], DOCS)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (3, 0), (3, 0), (4, 0), (4, 1)], LABELS)
    model = toxicity.learn(docs, labels, least_deviation=0.5)
    extra = docs.withColumns({"score": F.lit("x"), "offending": F.lit(1)})
    got = {(r.doc_id, r.score > 0.5) for r in toxicity.score(extra, model).collect()}
    assert got == {(1, False), (None, True), (2, False), (3, False), (4, True)}
    nothing = toxicity.learn(docs, labels.where("toxic = 0"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), toxicity.learn(docs.limit(0), labels)).count() == 0
