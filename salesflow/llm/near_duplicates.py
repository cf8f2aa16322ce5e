"""Near-duplicate documents by a chosen-path similarity join of their shingles.

Documents with the same shingles form a class. Each class gets minwise values, which two
classes share as often as their shingles overlap. A tree branches the classes by a few of
these values, chosen by the path so far, until few classes are left in a node; those are
compared with each other. Similar classes stay together on some path of some tree, and more
trees make it surer. Every link is then confirmed on the full shingle sets.

Nodes of many similar classes stay large. A few comparisons link most of their classes, and
then all that are not linked yet are compared with the whole node. Most pairs there may miss
the wanted similarity by little, so full sets are compared in place and only links come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from salesflow.functions.components import components
from salesflow.llm.storage import map_batches, placed, staged
from salesflow.llm.words import group_edges, mixed, slices, utf8, whole_groups, window_hashes, word_hashes

VALUES = 128  # minwise values of a class
NODE_SIZE = 16  # classes that are compared at once; a node of more is branched


def _shingles(text: bytes, size: int) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted; a shorter text is one shingle."""
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def _minwise() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7)
    return draw.integers(0, 1 << 63, VALUES, np.uint64), draw.integers(0, 1 << 63, VALUES, np.uint64) | np.uint64(1)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``row, doc_id, text_hash, n_shingles, shingles_hash, minwise`` of every document.

    A minwise value has 16 bits. The low bytes of all values come first, as a comparison of
    two documents can do with them.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flip, scale = _minwise()
        for batch in slices(batches):
            sets = [_shingles(t, size) for t in utf8(batch, "text")]
            minwise = []
            for s in sets:
                least = np.full(VALUES, np.iinfo(np.uint64).max)
                for first in range(0, len(s), 4096):  # a very long text in parts
                    least = np.minimum(least, ((s[first:first + 4096, None] ^ flip) * scale).min(axis=0))
                least = mixed(least, scale)  # the least hashes of a long text all start with zeros
                minwise.append((least >> np.uint64(48)).astype("<u2").view(np.uint8).reshape(VALUES, 2).T.tobytes() if len(s) else None)
            yield pa.record_batch([
                *(batch.column(c) for c in ("row", "doc_id", "text_hash")), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()), pa.array(minwise, pa.binary())],
                names=["row", "doc_id", "text_hash", "n_shingles", "shingles_hash", "minwise"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    return map_batches(rows, sign, f"row long, doc_id {kind}, text_hash long, n_shingles long, shingles_hash binary, minwise binary")


def _branched(nodes: DataFrame, levels: int) -> DataFrame:
    """``vertex, below, parent, path``: the nodes a class belongs to on each of the next
    ``levels`` below ``path``.

    A path chooses the minwise value that it branches by. Half of all paths choose two,
    so that similar classes still meet far below.
    """
    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16_384):
            halves = np.frombuffer(b"".join(batch.column("minwise").to_pylist()), np.uint8).reshape(-1, 2, VALUES)
            vertices = batch.column("vertex").to_numpy()
            path, row = batch.column("path").to_numpy().view(np.uint64), np.arange(len(vertices))
            for below in range(levels):
                forked = path & np.uint64(1) == 0
                parent, row = np.concatenate((path, path[forked])), np.concatenate((row, row[forked]))
                second = (np.arange(len(parent)) >= len(path)).astype(np.uint64)
                turn = mixed(parent, second)
                low, high = halves[row, :, turn % np.uint64(VALUES)].astype(np.uint64).T
                path = mixed(turn, low + (high << np.uint64(8)))
                yield pa.record_batch({"vertex": vertices[row], "below": np.full(len(row), below), "parent": parent.view(np.int64), "path": path.view(np.int64)})

    return map_batches(nodes.select("vertex", "path", "minwise"), branch, "vertex long, below long, parent long, path long")


def _leaves(classes: DataFrame, *, trees: int = 6, depth: int = 6) -> DataFrame:
    """``vertex, path, size`` of all nodes whose classes are to be compared.

    Few classes share a value with another, so the first branching leaves most of them
    alone. For those in nodes that are still large, all deeper nodes are laid out at once,
    and each path ends at its first small one.
    """
    roots = F.explode(F.array(*[F.xxhash64(F.lit(t)) for t in range(trees)]))
    first = _branched(classes.withColumn("path", roots), 1).select("vertex", "path")
    first = staged(first.join(first.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "path"), "nodes")
    large = first.where(F.col("size") > NODE_SIZE).select("vertex", "path")
    nodes = _branched(large.join(classes, "vertex"), depth - 1)

    sizes = nodes.groupBy("below", "parent", "path").agg(F.count("*").alias("size")).where("size > 1")
    parted = sizes.where(F.col("size") > NODE_SIZE).select(F.col("path").alias("parent"), F.lit(True).alias("parted"))
    ends = sizes.where((F.col("size") <= NODE_SIZE) | (F.col("below") == depth - 2)).join(parted, "parent", "left").where("below = 0 OR parted")
    deep = nodes.select("vertex", "path").join(ends.select("path", "size"), "path")
    return first.where(F.col("size") <= NODE_SIZE).select("vertex", "path", "size").union(deep.select("vertex", "path", "size"))


def candidate_pairs(classes: DataFrame, leaves: DataFrame, similarity: float, *, margin: float = 0.12) -> DataFrame:
    """``a, b, likeness, whole`` for classes that meet in a small node and share enough minwise
    values to be ``similarity`` alike, give or take ``margin``.

    Large nodes are dealt into small ones at random here; ``pairs_between`` finds the rest.
    ``whole`` tells pairs that meet in a node which was small by itself.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["path"]):
            edges = group_edges(table.column("path").to_numpy())
            order, sizes, whole = (table.column(c).to_numpy() for c in ("vertex", "n_shingles", "whole"))
            values = np.frombuffer(b"".join(table.column("low").to_pylist()), np.uint8).reshape(-1, VALUES)
            found = []
            for first, end in zip(edges[:-1], edges[1:]):
                i, j = np.triu_indices(end - first, 1)
                i, j = i + first, j + first
                near = np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j])
                i, j = i[near], j[near]
                if len(i):
                    alike = (values[i] == values[j]).mean(axis=1)
                    good = alike >= similarity - margin
                    found.append((order[i[good]], order[j[good]], alike[good], whole[i[good]]))
            if found:
                a, b, alike, small = map(np.concatenate, zip(*found))
                yield pa.record_batch({"a": np.maximum(a, b), "b": np.minimum(a, b), "likeness": alike, "whole": small})

    dealt = F.when(F.col("size") > NODE_SIZE, F.xxhash64("path", F.pmod(F.xxhash64("vertex", "path"), F.ceil(F.col("size") / NODE_SIZE))))
    members = leaves.select("vertex", F.coalesce(dealt, "path").alias("path"), (F.col("size") <= NODE_SIZE).alias("whole")).join(classes.select("vertex", "n_shingles", F.substring("minwise", 1, VALUES).alias("low")), "vertex")
    pairs = map_batches(members.repartition("path").sortWithinPartitions("path"), compare, "a long, b long, likeness double, whole boolean")
    return pairs.groupBy("a", "b").agg(F.first("likeness").alias("likeness"), F.max("whole").alias("whole"))


def _joining(sets: list[np.ndarray], held: np.ndarray, group: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[list[int], list[int]]:
    """Those of the pairs ``a, b`` that are similar on their full sets and join two groups.

    ``a`` is sorted. ``held`` has a zero for every number in the sets. Joined groups become one
    in ``group``.
    """
    links = ([], [])
    edges = group_edges(a)
    for first, end in zip(edges[:-1], edges[1:]):
        one, others = a[first], b[first:end]
        others = others[group[others] != group[one]]
        if not len(others):
            continue
        held[sets[one]] = 1
        compared = [sets[k] for k in others]
        sizes = np.fromiter(map(len, compared), np.int64, len(compared))
        common = np.add.reduceat(held[np.concatenate(compared)], np.cumsum(sizes) - sizes, dtype=np.int64)
        held[sets[one]] = 0
        for other in others[common >= similarity * (len(sets[one]) + sizes - common) - 1e-9]:
            if group[other] != group[one]:
                group[group == group[other]] = group[one]
                links[0].append(one)
                links[1].append(other)
    return links


def pairs_between(classes: DataFrame, large: DataFrame, groups: DataFrame, similarity: float, *, full: DataFrame | None = None,
                  block: int = 1000, margin: float = 0.12) -> DataFrame:
    """``a, b`` for all classes that meet in a ``large`` node, are in different ``groups`` and
    share enough minwise values.

    With the ``full`` sets, ``vertex, shingles``, these pairs are confirmed where they are found.
    Only links come out then, and no more than it takes to join their groups. Nodes of more than
    ``block`` classes, or a thousand times as many shingles, are compared block by block in
    separate tasks.
    """
    exact = full is not None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["part"], 1 if exact else 20_000):
            vertex, sizes, group, blocks, across = (table.column(c).to_numpy() for c in ("vertex", "n_shingles", "group", "block", "across"))
            values = np.frombuffer(b"".join(table.column("low").to_pylist()), np.uint8).reshape(-1, VALUES)
            edges, runs = group_edges(table.column("part").to_numpy()), group_edges(table.column("part").to_numpy(), group)
            ends = edges[np.searchsorted(edges, runs[:-1], "right")]
            if exact:
                numbers = np.unique(pc.list_flatten(table.column("shingles")).to_numpy(), return_inverse=True)[1]
                sets, held, group = np.split(numbers, np.cumsum(sizes)[:-1]), np.zeros(len(numbers), np.int8), group.copy()
            for start, stop, end in zip(runs[:-1], runs[1:], ends):  # a group against those after it
                step = max(1, 65_536 // max(1, end - stop))
                for top in range(start, stop, step) if stop < end else ():
                    i, j = slice(top, min(top + step, stop)), slice(stop, end)
                    near = np.minimum(sizes[i, None], sizes[j]) >= similarity * np.maximum(sizes[i, None], sizes[j])
                    near &= (~across[start] | (blocks[i, None] != blocks[j])) & (group[i, None] != group[j])
                    a, b = np.nonzero(near)
                    good = np.count_nonzero(values[a + top] == values[b + stop], axis=1) >= (similarity - margin) * VALUES
                    a, b = a[good] + top, b[good] + stop
                    if exact and len(a):
                        a, b = _joining(sets, held, group, a, b, similarity)
                    if len(a):
                        a, b = vertex[a], vertex[b]
                        yield pa.record_batch({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    sized = large.select("vertex", "path").join(classes.select("vertex", "n_shingles"), "vertex")
    grouped = sized.join(groups, F.col("vertex") == F.col("node"), "left").select("vertex", "path", "n_shingles", F.coalesce("component", "vertex").alias("group"))
    parted = grouped.groupBy("path").agg(F.count("*").alias("size"), (F.sum("n_shingles") / 1000).alias("weight"), F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    blocks = F.ceil(F.greatest("size", "weight") / block)
    dealt = grouped.join(parted.select("path", blocks.alias("blocks")), "path").withColumn("block", F.pmod(F.xxhash64("vertex", "path"), "blocks"))
    # Each block meets every block of its node once, itself included.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.xxhash64("path", F.least("block", "other"), F.greatest("block", "other"))
    members = met.select("vertex", "group", "block", (F.col("block") != F.col("other")).alias("across"), part.alias("part"))
    members = members.join(classes.select("vertex", "n_shingles", F.substring("minwise", 1, VALUES).alias("low")), "vertex")
    if exact:
        members = members.join(full, "vertex")
    return map_batches(members.repartition("part").sortWithinPartitions("part", "group"), compare, "a long, b long").distinct()


def _grouped(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component`` of every document; ``component`` is the
    same for all documents that links lead to."""
    signed = staged(signatures(docs, size), "signatures")
    # The first row of a class stands for it.
    first = F.min(F.struct("row", "text_hash", "doc_id", "n_shingles", "minwise")).alias("first")
    classes = staged(signed.where("n_shingles > 0").groupBy("shingles_hash").agg(first).select(
        "shingles_hash", F.col("first.row").alias("vertex"), "first.text_hash", "first.doc_id", "first.n_shingles", "first.minwise"), "classes")
    sketches = classes.select("vertex", "n_shingles", "minwise")
    leaves = staged(_leaves(sketches), "leaves")
    large = leaves.where(F.col("size") > NODE_SIZE)
    pairs = staged(candidate_pairs(sketches, leaves, similarity), "pairs")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [_shingles(t, size).view(np.int64) for t in utf8(batch, "text")]
            yield pa.record_batch([batch.column("vertex"), pa.array(sets, pa.list_(pa.int64()))], names=["vertex", "shingles"])

    compared = pairs.select(F.explode(F.array("a", "b")).alias("vertex")).union(large.select("vertex")).distinct()
    # Plain hashes let the join and the removal of repeated rows share one shuffle of the texts.
    same = ["id_hash", "text_hash"]
    wanted = classes.join(compared, "vertex").select("vertex", F.xxhash64("doc_id").alias("id_hash"), "text_hash")
    texts = docs.select(F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash"), "text")
    texts = texts.join(wanted, same).dropDuplicates(same).select("vertex", "text")
    full = placed(map_batches(texts, shingles, "vertex long, shingles array<long>"), "vertex", "shingles")

    def confirmed(chosen: DataFrame) -> DataFrame:
        a, b = (full.select(F.col("vertex").alias(v), F.col("shingles").alias(f"in_{v}")) for v in "ab")
        both = chosen.select("a", "b").join(a, "a").join(b, "b").withColumn("common", F.size(F.array_intersect("in_a", "in_b")))
        return both.where(F.col("common") >= similarity * (F.size("in_a") + F.size("in_b") - F.col("common")) - 1e-9).select("a", "b")

    # Each class is first held against the likeliest one before it, which joins up most
    # groups; of the other pairs, only those between different groups can still matter. Large
    # nodes are compared in whole then, so the few pairs known from them are not needed any more.
    likeliest = pairs.groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b"))
    links = staged(confirmed(likeliest), "links")
    groups = components(links)
    a, b = (groups.select(F.col("node").alias(v), F.col("component").alias(f"group_{v}")) for v in "ab")
    apart = pairs.where("whole").join(a, "a", "left").join(b, "b", "left").where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    between = pairs_between(sketches, large, groups, similarity, full=full)
    groups = components(links.union(between).union(confirmed(apart.join(likeliest, ["a", "b"], "left_anti"))))

    named = signed.select("row", "doc_id", "text_hash", "n_shingles", "shingles_hash").join(classes.select("shingles_hash", "vertex"), "shingles_hash", "left")
    named = named.join(groups, F.col("vertex") == F.col("node"), "left")
    return named.select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "vertex", "row").alias("component"))


def near_duplicates(docs: DataFrame, *, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their sets of ``size``-word shingles (A-Z in lower case) have a
    Jaccard similarity of at least ``similarity``. ``component_id`` is the smallest
    ``doc_id`` that links lead to, and the document with that id is ``kept``. A text with
    fewer words is one shingle; one without words, or null, is linked with nothing. Rows that
    share a ``doc_id`` are separate documents; a null ``doc_id`` names no component but its own.
    """
    named = _grouped(docs, size, similarity)
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component").select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, *, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` links.

    It is the row with the smallest ``doc_id``, null last, and of several such rows one with
    the least text hash. Texts without words are linked with nothing, so all of them stay.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = _grouped(docs, size, similarity).groupBy("component").agg(F.min(order).alias("first"), (F.max("n_shingles") == 0).alias("_wordless"))
    same = ["_id_hash", "_text_hash"]
    chosen = first.select(F.xxhash64("first.doc_id").alias("_id_hash"), F.col("first.text_hash").alias("_text_hash"), "_wordless").dropDuplicates(same)
    rows = docs.withColumns({"_id_hash": F.xxhash64("doc_id"), "_text_hash": F.xxhash64("text")}).join(chosen, same)
    # Rows equal in id and text are in one group, unless they have no words.
    single = rows.withColumn("_row", F.when(F.col("_wordless"), F.monotonically_increasing_id()))
    return single.dropDuplicates([*same, "_row"]).select(*docs.columns)
