"""Language identification with n-gram filters that hold all languages at once.

Each language has a Bloom filter of the letter trigrams that are usual in it. The
filters lie side by side, one bit per language in every slot, so that one look-up
returns the set of all languages that contain a trigram. A text's language is the one
that contains most of its trigrams, after taking off what the filter finds by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import map_batches, staged
from salesflow.llm.words import slices

UNKNOWN = "und"
_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code for the trigram around each character, whether that character is a letter,
    and where each text starts. Case and characters other than letters don't count."""
    lowered = [t.lower() + " " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    codes = np.where(letter, points, 32).astype(np.int64)
    around = np.concatenate(([32], codes, [32]))
    return (around[:-2] << 42) | (codes << 21) | around[2:], letter, np.cumsum([0, *map(len, lowered[:-1])])


@dataclass(frozen=True)
class LanguageFilters:
    """The filters of ``languages``: bit ``k % 64`` of ``slots[:, k // 64]`` belongs to language ``k``."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, trigrams: dict[str, np.ndarray], slots_per_trigram: int = 16) -> LanguageFilters:
        languages = sorted(trigrams)
        distinct = len(np.unique(np.concatenate([*trigrams.values(), np.empty(0, np.int64)])))
        size = 1 << max(10, (slots_per_trigram * distinct).bit_length())
        slots = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
        for k, language in enumerate(languages):
            for at in cls._places(trigrams[language], size):
                slots[at, k // 64] |= np.uint64(1 << (k % 64))
        return cls(languages, slots)

    @staticmethod
    def _places(trigrams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        shift = np.uint64(65 - size.bit_length())
        for h in _HASHES:
            yield (trigrams.astype(np.uint64) * np.uint64(h)) >> shift

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text and language, the share of the text's trigrams that the
        language contains, corrected for false positives."""
        trigrams, letter, starts = _trigrams(texts)
        found = None
        for at in self._places(trigrams, len(self.slots)):
            found = self.slots[at] if found is None else found & self.slots[at]
        found[~letter] = 0
        total = np.maximum(1, np.add.reduceat(letter, starts, dtype=np.int64))
        out = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            bit, word = np.uint64(k % 64), k // 64
            hits = np.add.reduceat((found[:, word] >> bit) & np.uint64(1), starts, dtype=np.int64)
            chance = np.mean((self.slots[:, word] >> bit) & np.uint64(1)) ** len(_HASHES)
            out[:, k] = (hits / total - chance) / (1 - chance)
        return np.clip(out, 0, 1)


def learn(labelled: DataFrame, *, least_share: float = 1e-5, least_ratio: float = 0.1) -> LanguageFilters:
    """Filters from the ``text`` and ``lang`` of all labelled documents.

    A trigram is usual in a language if it makes up ``least_share`` of the language's
    trigrams, which bounds a filter to ``1 / least_share`` entries, and at least
    ``least_ratio`` of the share it has in any other language, so that strays from
    mislabelled or mixed documents don't count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = pa.table({"text": batch.column("text"), "lang": batch.column("lang")})
            for language in table.column("lang").unique().to_pylist():
                texts = table.filter(pc.equal(table.column("lang"), language)).column("text").to_pylist()
                trigrams, letter, _ = _trigrams(texts)
                found, n = np.unique(trigrams[letter], return_counts=True)
                yield pa.record_batch({"lang": pa.array([language] * len(found), pa.string()), "trigram": found, "n": n.astype(np.int64)})

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
    counts = map_batches(rows, count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    counts = staged(counts, "trigram-counts")
    shares = counts.join(counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang").withColumn("share", F.col("n") / F.col("total"))
    most = shares.groupBy("trigram").agg(F.max("share").alias("most"))
    usual = shares.where(F.col("share") >= least_share).join(most, "trigram").where(F.col("share") >= least_ratio * F.col("most"))
    found = usual.select("lang", "trigram").toPandas()
    return LanguageFilters.build({language: rows.to_numpy() for language, rows in found.groupby("lang")["trigram"]})


def predict(docs: DataFrame, filters: LanguageFilters, *columns: str | Column) -> DataFrame:
    """``columns`` of every document (``doc_id`` if none are named) with ``lang_pred`` and ``score``.

    ``score`` is the corrected share of the text's trigrams that the language contains;
    of equal shares, the language first by name wins. A text that is null or has no letter
    is ``und`` with score 0, as is every text if no language was learned. Only ``text`` is
    looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept = docs.select(*(columns or ("doc_id",)))
    names = kept.columns
    rows = docs.select(*(columns or ("doc_id",)), F.coalesce("text", F.lit("")).alias("_text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            texts = batch.column("_text").to_pylist()
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if known.languages:
                shares = known.shares(texts)
                best, score = shares.argmax(axis=1), shares.max(axis=1)
            languages = [known.languages[k] if k >= 0 and any(map(str.isalpha, t)) else UNKNOWN for k, t in zip(best, texts)]
            score = np.where(np.array(languages, object) == UNKNOWN, 0.0, score)
            yield pa.record_batch([*(batch.column(c) for c in names), pa.array(languages, pa.string()), pa.array(score)], names=[*names, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in kept.dtypes)
    return map_batches(rows, judge, f"{schema}, lang_pred string, score double")
