"""Toxicity of texts and of their sentences, learned from labels of whole documents.

A label says that a document holds something toxic, not where. So each sentence gets its
own probability, and a document is toxic unless none of its sentences is (noisy-or). The
weights of words and word beginnings are fitted to make the documents' probabilities agree
with their labels, which in turn tells the offending sentences from the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import map_batches, staged
from salesflow.llm.words import slices

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST, _LONGEST = 3, 10  # letters of a word beginning that counts as a sign


def signs_of(word: str) -> list[str]:
    """The beginnings of a word, and the word itself with an end mark."""
    return [*(word[:k] for k in range(_SHORTEST, min(len(word), _LONGEST) + 1)), f"{word[:256]}."]


class _WordWeights(dict):
    """The weight of each word met, summed over its signs."""

    def __init__(self, signs: dict[str, float]) -> None:
        super().__init__()
        self.signs = signs

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = weight = sum(self.signs.get(s, 0.0) for s in signs_of(word))
        return weight


@dataclass
class ToxicityModel:
    """A sentence's log-odds are ``bias`` plus the weights of its distinct words' signs."""

    bias: float
    signs: dict[str, float]
    words: dict[str, float] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.words = _WordWeights(self.signs)

    def __reduce__(self):
        return ToxicityModel, (self.bias, self.signs)

    def judge(self, text: str, least: float) -> tuple[float, list[dict]]:
        """The text's probability, and ``start, length, score`` of the sentences from ``least`` on."""
        weight, clean, offending = self.words.__getitem__, 0.0, []
        logs: dict[float, tuple[float, float]] = {}
        for sentence in _SENTENCE.finditer(text):
            odds = self.bias + sum(map(weight, set(_WORD.findall(sentence.group().lower()))))
            if odds not in logs:
                log_clean = -float(np.logaddexp(0.0, odds))
                logs[odds] = log_clean, -float(np.expm1(log_clean))
            log_clean, score = logs[odds]
            clean += log_clean
            if score >= least:
                offending.append({"start": sentence.start(), "length": sentence.end() - sentence.start(), "score": score})
        return -float(np.expm1(clean)), offending


def fit(toxic: np.ndarray, sentence_of: np.ndarray, sign_of: np.ndarray, document_of: np.ndarray, n_signs: int, *,
        rounds: int = 400, shrink: float = 1e-4) -> tuple[float, np.ndarray]:
    """The bias and sign weights that make noisy-or agree with the labels ``toxic``.

    Sentence ``s`` belongs to document ``document_of[s]``; each pair of ``sentence_of`` and
    ``sign_of`` is one occurrence. Gradient steps with momentum (Adam) on the mean log loss.
    """
    n, weights = len(toxic), np.zeros(n_signs + 1)
    weights[-1] = np.log(max(toxic.mean(), 1e-6) * n / max(1, len(document_of)))
    momentum, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        odds = weights[-1] + np.bincount(sentence_of, weights[sign_of], len(document_of))
        # Minus the log of the chance that no sentence is toxic.
        doubt = np.maximum(np.bincount(document_of, np.logaddexp(0, odds), n), 1e-12)
        pull = np.where(toxic, -1 / np.expm1(np.minimum(doubt, 500)), 1.0) / n
        by_sentence = pull[document_of] / (1 + np.exp(-odds))
        slope = np.append(np.bincount(sign_of, by_sentence[sentence_of], n_signs), by_sentence.sum())
        slope[:-1] += shrink * weights[:-1]
        momentum = 0.9 * momentum + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        weights -= 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return float(weights[-1]), weights[:-1]


def learn(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, least_deviation: float = 5.0) -> ToxicityModel:
    """A model from the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with a null are left out, and of several
    for an id the largest counts). About ``sample`` labelled documents, chosen by a hash of
    their ids, are used, so what reaches the driver is bounded. A sign is kept if its share
    among toxic documents deviates from that among others by ``least_deviation`` standard errors.
    Without toxic or without other documents nothing can be learned, and all texts score 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is small whatever the size of the labels, so the texts stay in place.
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = staged(rows.select(F.monotonically_increasing_id().alias("row"), "toxic", "text"), "labelled-texts")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                found = {s for word in set(_WORD.findall(text.lower())) for s in signs_of(word)}
                yield pa.record_batch({"sign": pa.array(found, pa.string()), "toxic": pa.array([toxic] * len(found), pa.bool_())})

    totals = rows.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()
    if not totals.toxic or not totals.other:
        return ToxicityModel(float("-inf"), {})
    in_toxic, in_other = F.count_if("toxic") / totals.toxic, F.count_if(~F.col("toxic")) / totals.other
    overall = (F.count("*") + 1) / (totals.toxic + totals.other + 2)
    error = F.sqrt(overall * (1 - overall) * (1 / totals.toxic + 1 / totals.other))
    counted = map_batches(rows.select("toxic", "text"), find, "sign string, toxic boolean").groupBy("sign")
    telling = counted.agg((F.abs(in_toxic - in_other) / error).alias("deviation")).where(F.col("deviation") >= least_deviation)
    signs = sorted(r.sign for r in telling.select("sign").collect())
    number = {s: k for k, s in enumerate(signs)}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document as the numbers of the telling signs in its sentences."""
        for batch in slices(batches, 64):
            sentences = [
                [[number[s] for w in set(_WORD.findall(sentence.lower())) for s in signs_of(w) if s in number] for sentence in _SENTENCE.findall(text)]
                for text in batch.column("text").to_pylist()]
            yield pa.record_batch([
                batch.column("row"), batch.column("toxic"), pa.array([len(s) for s in sentences], pa.int64()),
                pa.array([[k for k, s in enumerate(ss) for _ in s] for ss in sentences], pa.list_(pa.int64())),
                pa.array([[i for s in ss for i in s] for ss in sentences], pa.list_(pa.int64()))], names=["row", "toxic", "n", "sentence", "sign"])

    bags = map_batches(rows, reduce, "row long, toxic boolean, n long, sentence array<long>, sign array<long>").toPandas().sort_values("row")
    n = bags["n"].to_numpy()
    starts = np.cumsum(n) - n
    sentence_of = np.concatenate([np.asarray(s, np.int64) + start for s, start in zip(bags["sentence"], starts)])
    bias, weights = fit(bags["toxic"].to_numpy(bool), sentence_of, np.concatenate([np.asarray(s, np.int64) for s in bags["sign"]]),
                        np.repeat(np.arange(len(n)), n), len(signs))
    return ToxicityModel(bias, dict(zip(signs, weights.tolist())))


def score(docs: DataFrame, model: ToxicityModel, *columns: str | Column, least: float = 0.5) -> DataFrame:
    """``columns`` of every document (``doc_id`` if none are named), its ``score`` and ``offending``.

    ``score`` is the probability that the text is toxic; a null text or one without a sentence
    has 0. ``offending`` lists the sentences whose own probability is at least ``least`` by ``start``
    and ``length`` in characters, and ``score``. Only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*(columns or ("doc_id",)))
    names = kept.columns
    rows = docs.select(*(columns or ("doc_id",)), F.coalesce("text", F.lit("")).alias("_text"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.judge(text, least) for text in batch.column("_text").to_pylist()]
            yield pa.record_batch([*(batch.column(c) for c in names), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], spans)],
                                  names=[*names, "score", "offending"])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in kept.dtypes)
    return map_batches(rows, judge, f"{schema}, score double, offending array<struct<start: long, length: long, score: double>>")
