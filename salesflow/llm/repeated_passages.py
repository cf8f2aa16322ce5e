"""Remove passages that occur more than once in a corpus, found with suffix trees.

A text's suffixes start at each of its words, and a passage repeats where two suffixes
agree for long enough. Not every suffix is needed: of the word positions in a passage, the
one with the least hash of the words after it is its anchor, and equal passages have equal
anchors. Anchored suffixes are split by their first words into groups that fit in memory.
Each group is sorted into its suffix tree, whose nodes at sufficient depth are the repeats.
Where a prefix is shared by too many suffixes for one group, it is lengthened to the whole
passage; such a prefix is a repeat by itself and only has to be counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import map_batches, placed, release_memory, staged
from salesflow.llm.words import mixed, slices, utf8, whole_groups, window_hashes, word_hashes

PREFIX = 10  # words of the shortest prefix that suffixes are split by
_WITH_GAP = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def _anchors(prefixes: np.ndarray, passage: int) -> np.ndarray:
    """The positions with the least prefix hash, the first of equals, in any passage."""
    span = passage - PREFIX + 1
    if len(prefixes) < span:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(prefixes, span)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _suffix_tree(suffixes: np.ndarray, before: np.ndarray, room_before: np.ndarray, room_after: np.ndarray, passage: int) -> np.ndarray:
    """For each anchored suffix, a bit ``j`` if the passage that starts ``j`` words before
    the anchor occurs more than once.

    ``suffixes`` has the hashed words from the anchor on and ``before`` those ahead of it,
    nearest first. In sorted order, the suffixes below a node are neighbours that agree to
    the node's depth; those which also agree ahead of the anchor repeat a passage.
    """
    order = np.argsort(np.ascontiguousarray(suffixes.astype(">u4")).view(f"V{4 * passage}").ravel(), kind="stable")
    ordered = suffixes[order]
    differs = ordered[1:] != ordered[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), passage)
    ahead, found = np.zeros(len(order), np.uint64), np.zeros(len(order), np.int64)
    for j in range(passage - PREFIX + 1):
        if j:
            ahead = mixed(ahead, before[order, j - 1].astype(np.uint64))
        node = np.concatenate(([0], np.cumsum(common < passage - j))).astype(np.uint64)
        inside = np.flatnonzero((room_before[order] >= j) & (room_after[order] >= passage - j))
        _, member, times = np.unique(mixed(node[inside], ahead[inside]), return_inverse=True, return_counts=True)
        found[order[inside[times[member] > 1]]] |= 1 << j
    return found


def _find_anchors(texts: DataFrame, passage: int) -> DataFrame:
    """``row, spot, id_hash, text_hash, n_words`` with each text's anchors and their prefixes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches):
            words = [text.split() for text in utf8(batch, "text")]
            prefixes = [window_hashes(word_hashes(w), PREFIX) for w in words]
            at = [_anchors(p, passage) for p in prefixes]
            yield pa.record_batch([
                *(batch.column(c) for c in ("row", "spot", "id_hash", "text_hash")), pa.array([len(w) for w in words], pa.int64()),
                pa.array(at, pa.list_(pa.int64())), pa.array([p[a].view(np.int64) for p, a in zip(prefixes, at)], pa.list_(pa.int64()))],
                names=["row", "spot", "id_hash", "text_hash", "n_words", "at", "prefix"])

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "spot", "id_hash", "text_hash", "text")
    schema = "row long, spot long, id_hash long, text_hash long, n_words long, at array<long>, prefix array<long>"
    return map_batches(rows, find, schema)


def _repeats_in_groups(texts: DataFrame, passage: int) -> DataFrame:
    """``row, start`` of repeated passages over the ``anchors`` of each text, by suffix trees."""
    back = passage - PREFIX

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches, 64):
            anchors = [np.array(a, np.int64) for a in batch.column("anchors").to_pylist()]
            around, prefix, after = [], [], []
            for text, at in zip(utf8(batch, "text"), anchors):
                words = word_hashes(text.split())
                padded = np.concatenate((np.zeros(back, "<u4"), words.astype("<u4"), np.zeros(passage, "<u4")))
                around += [padded[a:a + back + passage].tobytes() for a in at.tolist()]
                prefix.append(window_hashes(words, PREFIX)[at].view(np.int64))
                after.append(len(words) - at)
            rows = np.repeat(batch.column("row").to_numpy(), [len(a) for a in anchors])
            yield pa.record_batch({
                "row": rows, "at": np.concatenate(anchors), "after": np.concatenate(after), "prefix": np.concatenate(prefix), "words": pa.array(around, pa.binary())})

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for table in whole_groups(batches, ["prefix"]):
            words = np.frombuffer(b"".join(table.column("words").to_pylist()), "<u4").reshape(-1, back + passage)
            rows, at, after = (table.column(c).to_numpy() for c in ("row", "at", "after"))
            found = _suffix_tree(words[:, back:], words[:, :back][:, ::-1], at, after, passage)
            for j in range(back + 1):
                hit = (found >> j) & 1 == 1
                if hit.any():
                    yield pa.record_batch({"row": rows[hit], "start": at[hit] - j})

    suffixes = map_batches(texts, cut, "row long, at long, after long, prefix long, words binary")
    return map_batches(suffixes.repartition("prefix").sortWithinPartitions("prefix"), repeats, "row long, start long")


def _repeats_by_count(texts: DataFrame, passage: int) -> DataFrame:
    """``row, start`` of repeated passages over the ``anchors`` of each text, by counting
    equal passages; no task holds all passages of a prefix."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches, 64):
            for row, text, anchors in zip(batch.column("row").to_pylist(), utf8(batch, "text"), batch.column("anchors").to_pylist()):
                whole = window_hashes(word_hashes(text.split()), passage).view(np.int64)
                over = np.unique(np.add.outer(np.array(anchors, np.int64), np.arange(PREFIX - passage, 1)))
                over = over[(over >= 0) & (over < len(whole))]
                yield pa.record_batch({"row": np.full(len(over), row), "start": over, "passage": whole[over]})

    passages = staged(map_batches(texts, cut, "row long, start long, passage long"), "passages")
    return passages.join(passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1"), "passage").select("row", "start")


def without_repeats(docs: DataFrame, *columns: str, passage: int = 50, group_size: int = 20_000) -> DataFrame:
    """Every document's ``doc_id`` and ``columns``, its ``text`` without repeated passages,
    ``n_words`` before and ``n_removed``.

    A word is removed if it lies in a run of ``passage`` words (11 to 70) that also starts
    anywhere else, in the same text or another. All texts are judged as they came in, so no
    occurrence stays. White space goes with the word behind it; a text that loses nothing
    stays as it is. A null text reads as empty, and rows that share a ``doc_id`` are
    separate documents.
    """
    kept = dict.fromkeys(("doc_id", *columns))
    texts = docs.select(*kept, F.coalesce("text", F.lit("")).alias("text"))
    # A row is found again by its id and text. Texts are shuffled once, to where the hash of
    # both puts them; whatever is found out about them later comes to them there.
    texts = texts.withColumns({"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")})
    texts = placed(texts.withColumn("spot", F.xxhash64("id_hash", "text_hash")), "spot", "texts", compression="zstd")
    anchors = staged(_find_anchors(texts, passage), "anchors")
    # Of equal texts, one is looked into for the others; all of them repeat end to end.
    copies = anchors.where(F.size("at") > 0).groupBy("text_hash", "n_words").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    single = anchors.select("row", "at", "prefix").join(copies.select("row"), "row")
    single = single.select("row", F.explode(F.arrays_zip("at", "prefix")).alias("a")).select("row", "a.*")
    shared = single.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    repeated = staged(single.join(shared, "prefix").select("row", "at", (F.col("n") > group_size).alias("crowded")), "repeated-prefixes")

    same = ["spot", "id_hash", "text_hash"]

    def of_texts(rows: DataFrame, how: str) -> DataFrame:
        """``texts`` joined with ``rows`` of the same id and text. Only ``spot`` is a join key, so
        that the texts can stay; the hashes behind it are compared with it."""
        rows = rows.select([F.col(c).alias(f"r_{c}") if c in same else F.col(c) for c in rows.columns])
        equal = [F.col(c).bitwiseXOR(F.col(f"r_{c}")) == 0 for c in same[1:]]
        return texts.join(rows, [F.col("spot") == F.col("r_spot"), *equal], how).drop(*(f"r_{c}" for c in same))

    def looked_into(crowded: bool) -> DataFrame:
        wanted = repeated.where(F.col("crowded") == crowded).groupBy("row").agg(F.collect_list("at").alias("anchors")).join(anchors.select("row", *same), "row")
        return of_texts(wanted, "inner").dropDuplicates(same).select("row", "text", "anchors")

    found = _repeats_in_groups(looked_into(False), passage)
    if not repeated.where("crowded").isEmpty():
        found = found.union(_repeats_by_count(looked_into(True), passage))
    found = found.groupBy("row").agg(F.collect_set("start").alias("starts"))
    copied = anchors.select("row", "text_hash", "n_words").join(copies.where("copies > 1").select("text_hash", "n_words"), ["text_hash", "n_words"]).select("row", F.lit(True).alias("whole"))
    repeats = anchors.select("row", *same).join(found, "row", "left").join(copied, "row", "left").where("starts IS NOT NULL OR whole")
    repeats = staged(repeats.dropDuplicates(same).select(*same, "starts", "whole"), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches):
            out, n_words, n_removed = [], [], []
            for text, starts, whole in zip(utf8(batch, "text"), batch.column("starts").to_pylist(), batch.column("whole").to_pylist()):
                words = text.split()
                n_words.append(len(words))
                if not whole and not starts:
                    n_removed.append(0)
                    out.append(text)
                    continue
                edges = np.zeros(len(words) + 1, np.int64)
                if whole:
                    edges[0] = 1
                else:
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.array(starts) + passage, -1)
                stay = edges[:-1].cumsum() == 0
                n_removed.append(len(words) - int(stay.sum()))
                out.append(b"".join(compress(_WITH_GAP.findall(text), stay)))
            yield pa.record_batch([
                *(batch.column(c) for c in kept), pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=[*kept, "text", "n_words", "n_removed"])

    schema = ", ".join(f"`{c}` {dict(docs.dtypes)[c]}" for c in kept)
    return map_batches(of_texts(repeats, "left").select(*kept, "text", "starts", "whole"), remove, f"{schema}, text string, n_words long, n_removed long")
