"""Words of a text and 64-bit hashes of words and word windows.

A word is a run of bytes other than space and the control characters 9 to 13,
which is how ``bytes.split`` divides UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The same words for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"

_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(29)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes; order matters."""
    h = left * _LEFT + (right ^ (right >> _SHIFT)) * _RIGHT
    return h ^ (h >> _SHIFT)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by doubling: a window is
    put together from windows whose sizes are powers of two."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    power, block, done, result = 1, hashes, 0, None
    while True:
        if size & power:
            part = block[done:done + count]
            result = part if result is None else mixed(result, part)
            done += power
        if done == size:
            return result.copy()
        block = mixed(block[:-power], block[power:])
        power *= 2


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to ``rows`` rows, so that the Python objects made from one
    piece stay small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null reads as empty."""
    values = batch.column(column)
    kind = pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()
    return [v or b"" for v in values.cast(kind).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that part no group, from batches sorted by ``keys``.

    Many small groups share a table, so that each costs no call of its own; a table is
    larger only where one group is.
    """
    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        last = np.ones(count, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            last &= values == values[-1]
        cut = count - (count if last.all() else int(last[::-1].argmin()))
        if cut:
            yield table.slice(0, cut)
            waiting, count = table.slice(cut).to_batches(), count - cut
    if count:
        yield pa.Table.from_batches(waiting).combine_chunks()


def group_edges(*keys: np.ndarray) -> np.ndarray:
    """Where each group starts in sorted keys, and their end."""
    changed = np.zeros(len(keys[0]) - 1, bool)
    for key in keys:
        changed |= key[1:] != key[:-1]
    return np.concatenate(([0], np.flatnonzero(changed) + 1, [len(keys[0])]))
