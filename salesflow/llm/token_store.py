"""Token ids on disk: one compressed frame per document, readable one by one.

A store is a folder with two Parquet tables:

* ``dictionary``: one row with the zstandard dictionary that all frames share and
  its hash.
* ``blocks``: runs of documents in ascending ``doc_id``. A block holds its documents'
  ids, token counts and frame offsets (the index), the hash of the dictionary it
  needs, and the frames themselves. The index can be read without the frames.

Frames hold ids as little-endian unsigned integers of ``id_bytes`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.storage import map_batches
from salesflow.llm.token_ids import token_ids
from salesflow.llm.words import slices

_BLOCKS = (
    "part int, block int, start long, first_id long, last_id long, doc_ids array<long>, n_tokens array<long>, "
    "offsets array<long>, id_bytes int, dictionary_hash string, frames binary"
)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary trained on serialized id arrays; empty if there are too few."""
    if sum(map(len, samples)) < 8 * size or len(samples) < 16:
        return b""
    return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()


def _zstd_dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_store(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0,
                sample_documents: int = 2000, sample_chars: int = 50_000, dictionary_bytes: int = 64 * 1024) -> None:
    """Encode ``text`` of every document, add ``end_id`` and write the store to ``path``.

    The dictionary is trained on about ``sample_documents`` documents of at most
    ``sample_chars`` characters, drawn by a hash over the whole table; all documents
    are encoded and stored whole. A null text is stored as the end id alone, a null
    ``doc_id`` comes first, and rows that share a ``doc_id`` are stored one by one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()
    id_bytes = 2 if token_ids(tokenizer_file).vocabulary_size <= 1 << 16 and end_id < 1 << 16 else 4

    def serialized(texts: list[str]) -> list[bytes]:
        encoded = [ids + end for ids in token_ids(tokenizer_file).encode(texts)]
        return [np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes() for ids in encoded]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"ids": serialized(batch.column("text").to_pylist())})

    share = min(1.0, sample_documents / max(1, docs.count()))
    drawn = docs.where((F.length("text") <= sample_chars) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
    trained = _dictionary([bytes(r.ids) for r in map_batches(drawn.select("text"), sample, "ids binary").collect()], dictionary_bytes)
    dictionary_hash = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(dictionary_hash, bytearray(trained))], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(trained)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_zstd_dictionary(shared.value), write_content_size=True)
        part, start = TaskContext.get().partitionId(), 0
        schema = pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
            ("id_bytes", pa.int32()), ("dictionary_hash", pa.string()), ("frames", pa.binary())])
        for k, batch in enumerate(slices(batches)):
            ids, arrays = batch.column("doc_id").to_pylist(), serialized(batch.column("text").to_pylist())
            frames = [compressor.compress(a) for a in arrays]
            counts = [len(a) // id_bytes for a in arrays]
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            known = [i for i in ids if i is not None]
            row = (part, k, start, min(known, default=None), max(known, default=None), ids, counts, offsets, id_bytes, dictionary_hash, b"".join(frames))
            yield pa.record_batch([[v] for v in row], schema=schema)
            start += sum(counts)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    map_batches(ordered, blocks, _BLOCKS).write.parquet(f"{path}/blocks")


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the stored documents, or of ``doc_ids`` only.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian
    unsigned 32-bit integers. With ``doc_ids``, blocks are chosen by their stored id
    range and only the frames asked for are decompressed.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per stored file part, so this table stays small whatever the documents.
    parts = (
        blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("total"))
        .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    )
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.lit(False) if not wanted else (F.col("first_id") <= max(wanted)) & (F.col("last_id") >= min(wanted)))
    dictionaries = {r.dictionary_hash: bytes(r.dictionary) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    shared = spark.sparkContext.broadcast(dictionaries)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: zstandard.ZstdDecompressor(dict_data=_zstd_dictionary(v)) for k, v in shared.value.items()}
        for block in slices(batches, 1):
            b = {name: block.column(name)[0] for name in block.schema.names}
            reader, frames = readers[b["dictionary_hash"].as_py()], b["frames"].as_buffer()
            ids, counts, offsets = (b[k].as_py() for k in ("doc_ids", "n_tokens", "offsets"))
            starts = np.cumsum([b["part_start"].as_py() + b["start"].as_py(), *counts]).tolist()
            chosen = [k for k, i in enumerate(ids) if wanted is None or i in wanted]
            arrays = [np.frombuffer(reader.decompress(frames[offsets[k]:offsets[k + 1]]), f"<u{b['id_bytes'].as_py()}") for k in chosen]
            yield pa.record_batch({
                "doc_id": pa.array([ids[k] for k in chosen], pa.int64()), "start": pa.array([starts[k] for k in chosen], pa.int64()),
                "n_tokens": pa.array([len(a) for a in arrays], pa.int64()), "ids": pa.array([a.astype("<u4").tobytes() for a in arrays], pa.binary())})

    return map_batches(blocks.join(F.broadcast(parts), "part"), documents, "doc_id long, start long, n_tokens long, ids binary")
