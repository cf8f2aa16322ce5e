"""Near-duplicate vectors through binary codes learned by iterative quantisation.

A rotation is learned that turns the vectors' main axes so that their signs, read as bits,
lose as little as possible; every bit then halves the data. Stretches of the code index
several tables. Vectors that meet in any table are compared by their exact cosine, so a
table too many costs time and one too few costs links, but no link is ever wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.components import components
from salesflow.llm.storage import map_batches, staged
from salesflow.llm.words import group_edges, slices, whole_groups


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the norm
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantised(centred: np.ndarray, draw: np.random.Generator, rounds: int = 25) -> np.ndarray:
    """Axes whose signs make balanced codes: the main axes, turned in rounds towards the
    nearest corners of the cube."""
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    projected = centred @ axes.T
    turn, _ = np.linalg.qr(draw.normal(size=(len(axes), len(axes))))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = right.T @ left.T
    return axes.T @ turn


@dataclass(frozen=True)
class CodeTables:
    """``axes`` has ``bits`` columns for each table; the signs along them are its key."""

    centre: np.ndarray
    axes: np.ndarray
    bits: int

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """The key of each vector in each table."""
        signs = ((unit - self.centre) @ self.axes >= 0).reshape(len(unit), -1, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def learn_tables(sample: np.ndarray, vectors: int, similarity: float, *, recall: float = 0.97, bucket: int = 24, together: int = 1000) -> CodeTables:
    """Tables for ``vectors`` vectors like those of ``sample`` (unit length).

    Keys are long enough that about ``bucket`` vectors share one. Tables are added until
    they hold together the share ``recall`` of pairs made to be just ``similarity`` alike,
    the hardest that count; closer pairs are found more often. Few vectors need no codes:
    up to ``together`` of them share one bucket and are all compared.
    """
    if vectors <= together:
        return CodeTables(np.zeros(sample.shape[1]), np.zeros((sample.shape[1], 1)), 1)
    draw = np.random.default_rng(11)
    centre, size = sample.mean(axis=0), sample.shape[1]
    noise = draw.normal(size=(min(len(sample), 4000), size))
    known = sample[:len(noise)]
    noise -= (noise * known).sum(axis=1, keepdims=True) * known
    length = np.linalg.norm(noise, axis=1, keepdims=True)
    moved = similarity * known + np.sqrt(1 - similarity**2) * noise / np.where(length > 0, length, 1)
    bits, axes = 0, np.empty((size, 0))
    met = np.zeros(len(known), bool)
    while met.mean() < recall:
        own = _quantised(sample - centre, draw)
        bits = bits or int(np.clip(np.ceil(np.log2(max(2, vectors / bucket))), 1, min(own.shape[1], 40)))
        for first in range(0, own.shape[1] - bits + 1, bits):
            table = CodeTables(centre, own[:, first:first + bits], bits)
            met |= table.keys(known)[:, 0] == table.keys(moved)[:, 0]
            axes = np.hstack((axes, table.axes))
            if met.mean() >= recall:
                break
    return CodeTables(centre, axes, bits)


def _links(unit: np.ndarray, keys: np.ndarray, tables: np.ndarray, blocks: np.ndarray, copies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Within one bucket: how many vectors each is first linked with here, and the first
    member of the linked group it is in."""
    alike = unit @ unit.T >= similarity
    np.fill_diagonal(alike, False)
    if blocks[0] != blocks[-1] or blocks.min() != blocks.max():
        alike &= blocks[:, None] != blocks[None, :]
    group = np.arange(len(unit))
    if not alike.any():
        return np.zeros(len(unit), np.int64), group
    while True:
        least = np.minimum(group, np.where(alike, group, len(unit)).min(axis=1))
        if (least == group).all():
            break
        group = least
    i, j = np.nonzero(np.triu(alike))
    new = np.ones(len(i), bool)  # a pair counts in the first table where it meets
    for earlier in range(tables[0]):
        new &= keys[i, earlier] != keys[j, earlier]
    i, j = i[new], j[new]
    return (np.bincount(i, copies[j], len(unit)) + np.bincount(j, copies[i], len(unit))).astype(np.int64), group


def linked_vectors(vectors: DataFrame, *, similarity: float = 0.9, sample: int = 20_000, block: int = 1000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for rows of ``vec_id, embedding``.

    Vectors are linked if their cosine is at least ``similarity``. ``component_id`` is the
    smallest ``vec_id`` that links lead to; the vector with that id is ``kept``. A vector that
    is null, zero, holds null or non-finite components or has another length than most is
    linked with nothing. Rows that share a ``vec_id`` are separate vectors.

    The codes are learned from about ``sample`` distinct vectors; all vectors are indexed.
    Buckets of more than ``block`` vectors are compared block by block in separate tasks.
    """
    spark = vectors.sparkSession
    wide = "double" in dict(vectors.dtypes)["embedding"]
    length = vectors.where("embedding IS NOT NULL").agg(F.mode(F.size("embedding"))).first()[0] or 0
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (F.size("embedding") == length) & finite & F.exists("embedding", lambda x: x != 0)
    number = "<f8" if wide else "<f4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            column = batch.column("embedding")
            values = column.drop_null().flatten().to_numpy(zero_copy_only=False).astype(number).reshape(-1, max(1, length)) + 0.0
            packed = iter(values.astype(number))
            yield pa.record_batch([batch.column("row"), batch.column("vec_id"), pa.array([next(packed).tobytes() if v else None for v in column.is_valid().to_pylist()], pa.binary())], names=["row", "vec_id", "vector"])

    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    packed = staged(map_batches(rows, pack, f"row long, vec_id {dict(vectors.dtypes)['vec_id']}, vector binary").withColumn("digest", F.md5("vector")), "vectors")
    # Equal vectors are one class, and each is linked with all others of it.
    classes = packed.where("vector IS NOT NULL").groupBy("digest").agg(F.min("row").alias("vertex"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    classes = staged(classes, "vector-classes")
    n = classes.count()
    if n:
        share = min(1.0, sample / n)
        drawn = classes.where(F.pmod(F.xxhash64("vertex"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toPandas()
        drawn = classes.limit(2).select("vector").toPandas() if drawn.empty else drawn
        tables = spark.sparkContext.broadcast(learn_tables(_unit(np.frombuffer(b"".join(drawn.vector), number).reshape(-1, length)), n, similarity))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            if batch.num_rows:
                unit = _unit(np.frombuffer(b"".join(batch.column("vector").to_pylist()), number).reshape(-1, length))
                yield pa.record_batch([batch.column("vertex"), batch.column("copies"), batch.column("vector"), pa.array(list(tables.value.keys(unit)), pa.list_(pa.int64()))], names=["vertex", "copies", "vector", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["part"], 4000):
            edges = group_edges(table.column("part").to_numpy())
            vertex, copies, number_of, blocks = (table.column(c).to_numpy() for c in ("vertex", "copies", "table", "block"))
            unit = _unit(np.frombuffer(b"".join(table.column("vector").to_pylist()), number).reshape(-1, length))
            keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(vertex), -1)
            links, first = np.zeros(len(vertex), np.int64), np.arange(len(vertex))
            for a, b in zip(edges[:-1], edges[1:]):
                links[a:b], group = _links(unit[a:b], keys[a:b], number_of[a:b], blocks[a:b], copies[a:b], similarity)
                first[a:b] = group + a
            hit = (links > 0) | (first != np.arange(len(vertex)))
            yield pa.record_batch({"a": vertex[hit], "b": vertex[first[hit]], "links": links[hit]})

    if n:
        indexed = staged(map_batches(classes, index, "vertex long, copies long, vector binary, keys array<long>"), "vector-codes")
        places = indexed.select("vertex", F.posexplode("keys").alias("table", "key"))
        sizes = places.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
        blocks = F.ceil(F.col("size") / block)
        dealt = places.join(sizes, ["table", "key"]).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("vertex", "table"), "blocks"))
        # Each block meets every block of its bucket once, itself included.
        met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        part = F.xxhash64("table", "key", F.least("block", "other"), F.greatest("block", "other"))
        members = met.select("vertex", "table", "block", part.alias("part")).join(indexed, "vertex")
        found = map_batches(members.repartition("part").sortWithinPartitions("part", "vertex"), compare, "a long, b long, links long")
    else:
        found = spark.createDataFrame([], "a long, b long, links long")
    found = staged(found, "vector-links")
    groups, links = components(found), found.groupBy("a").agg(F.sum("links").alias("links"))
    named = packed.select("row", "vec_id", "digest").join(classes.select("digest", "vertex", "copies"), "digest", "left")
    named = named.join(groups, F.col("vertex") == F.col("node"), "left").join(links, F.col("vertex") == F.col("a"), "left").withColumn("component", F.coalesce("component", "vertex", "row"))
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return named.join(least, "component").select("vec_id", n_links.alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
