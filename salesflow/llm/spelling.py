"""Group spelling variants: words that differ from a more frequent one by a single letter.

One edit changes a word's letter counts by at most two in squared distance, and its length
by at most one. Words are laid out in blocks by length and by the number of letters from
two groups, of which an edit changes each by one at most, so every word meets only the
blocks next to its own. Where two blocks meet, one matrix product gives all distances
between their words, and the few pairs within two are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import map_batches, staged
from salesflow.llm.words import slices, utf8

_WORD = re.compile("[a-zÀ-ÿ]+")
_LETTERS = 26 + 64  # a to z, then U+00C0 to U+00FF

# Two groups of letters that make up about a third of most texts each.
_VOWELS = "aeiouàáâäèéêìíòóöùúü"
_CONSONANTS = "lnrst"

# From a block to those that can hold near words: changes in length and in letters of
# either group. Of two opposite changes one is enough.
_STEPS = [(0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 1, -1), (1, 0, 0), (1, 1, 0), (1, 0, 1)]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts, A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            for text in utf8(batch, "text"):
                # Lower-casing bytes changes A to Z only.
                counts.update(_WORD.findall(text.lower().decode()))
            if len(counts) > 200_000:
                yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
                counts.clear()
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return map_batches(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """The letters of equally long words, one row a word, as numbers below ``_LETTERS``."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    return np.where(points < 128, points - ord("a"), points - 0xC0 + 26).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    cells = np.arange(len(letters))[:, None] * _LETTERS + letters
    exact = np.float32 if letters.shape[1] < 2048 else np.float64
    return np.bincount(cells.ravel(), minlength=len(letters) * _LETTERS).reshape(len(letters), _LETTERS).astype(exact)


def near_pairs(left: list[str], right: list[str] | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all words of ``left`` and ``right`` that are one edit apart.

    All words of a side are equally long, those on the right as long as the left ones or
    longer by one. Without ``right``, the words on the left are compared with each other.
    """
    a = _letters(left)
    b = a if right is None else _letters(right)
    x, y = _counts(a), _counts(b)
    distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    close = distance <= 2
    i, j = np.nonzero(np.triu(close, 1) if right is None else close)
    found = []
    for first in range(0, len(i), 1 << 16):
        one, other = a[i[first:first + (1 << 16)]], b[j[first:first + (1 << 16)]]
        if one.shape[1] == other.shape[1]:
            found.append((one != other).sum(axis=1) == 1)
        else:
            # Equal up to some letter, and from there on after leaving that letter out.
            ahead = np.logical_and.accumulate(one == other[:, :-1], axis=1).sum(axis=1)
            behind = np.logical_and.accumulate((one == other[:, 1:])[:, ::-1], axis=1).sum(axis=1)
            found.append(ahead + behind >= one.shape[1])
    near = np.concatenate(found) if found else np.empty(0, bool)
    return i[near], j[near]


def near_words(vocabulary: DataFrame, *, block_letters: int = 32_768) -> DataFrame:
    """``word, near, near_n`` for all words of ``vocabulary`` (``word, n``, each word once)
    that differ by one inserted, deleted or replaced letter, in both directions.

    ``block_letters`` bounds a block, and so what two blocks need in memory when they meet;
    longer lists of similar words are dealt over several blocks.
    """
    spot = ["length", "vowels", "consonants"]
    words = vocabulary.select(
        "word", "n", F.length("word").alias("length"),
        *((F.length("word") - F.length(F.translate("word", group, ""))).alias(name) for name, group in (("vowels", _VOWELS), ("consonants", _CONSONANTS))))
    parts = words.groupBy(*spot).agg(F.ceil(F.sum("length") / block_letters).alias("parts"))
    words = words.join(parts, spot).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    blocks = words.groupBy(*spot, "part").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))
    blocks = staged(blocks.withColumn("block", F.concat_ws(" ", *spot, "part")), "word-blocks")

    # Blocks are paired by name first, so that the pairs of a crowded spot spread over tasks.
    steps = F.explode(F.array(*(F.struct(*(F.lit(d).alias(c) for c, d in zip(spot, step))) for step in _STEPS)))
    one = blocks.select(F.col("block").alias("left"), *spot, steps.alias("step"))
    one = one.select("left", *((F.col(c) + F.col(f"step.{c}")).alias(c) for c in spot))
    pairs = one.join(blocks.select(F.col("block").alias("right"), *spot), spot)
    same_spot = F.substring_index("left", " ", 3) == F.substring_index("right", " ", 3)
    pairs = pairs.where(~same_spot | (F.col("left") <= F.col("right"))).select("left", "right")

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(name), F.col("words").alias(f"{name}_words"), F.col("counts").alias(f"{name}_counts"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16):
            for left, right, a, n, b, m in zip(*(column.to_pylist() for column in batch.columns)):
                i, j = near_pairs(a, None if left == right else b)
                if len(i):
                    a, b, n, m = np.array(a, object)[i], np.array(b, object)[j], np.array(n)[i], np.array(m)[j]
                    yield pa.record_batch({"word": pa.array(np.concatenate((a, b)), pa.string()), "near": pa.array(np.concatenate((b, a)), pa.string()),
                                           "near_n": np.concatenate((m, n))})

    met = pairs.join(side("left"), "left").join(side("right"), "right").select("left", "right", "left_words", "left_counts", "right_words", "right_counts")
    return map_batches(met, meet, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form reached from each word of ``forms`` (``word, form``).

    Each round doubles the steps taken. Counts double from form to form, so there are fewer
    than 64 steps and at most six rounds.
    """
    reached = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(reached.join(further, "root", "left"), "word-roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, *, least_length: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """Each word of all texts with the form it is likely a variant of.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, of at
    least ``least_length`` letters that occurs at least ``least_count`` times. Returns ``word``;
    ``form``, the most frequent word one edit away (the first of equals in code-point order), if
    it occurs at least ``least_ratio`` (2 or more) times as often, else null; ``root``, where
    forms of forms end, the word itself if it has no form; ``n``, its count; ``n_near``, the number of
    words one edit away; ``form_n``, the form's count. Null texts hold no words, repeated rows
    count each, and all columns but ``text`` are ignored.
    """
    if least_ratio < 2:
        raise ValueError("least_ratio must be 2 or more, or forms could lead back to a word")
    vocabulary = staged(count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    wins = -F.col("best.rank") >= least_ratio * F.col("n")
    words = staged(vocabulary.join(near, "word", "left").select(
        "word", F.when(wins, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(wins, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
