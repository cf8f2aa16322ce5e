"""Pack documents into training sequences of a fixed length, with little left over.

Only the lengths matter to the packing, and no piece is longer than a sequence. So the
search runs on a table of how many pieces have each length, which never has more rows
than a sequence has tokens. It yields fillings with the number of times each is used;
the pieces then find their places in them as one join.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.running import with_running_total
from salesflow.llm.storage import map_batches, staged
from salesflow.llm.token_ids import token_ids
from salesflow.llm.words import slices


def _fillings(counts: dict[int, int], lengths: list[int], room: int, nodes: int) -> Iterator[tuple[int, ...]]:
    """Fillings of ``room``, longest pieces first, that no other filling dominates.

    A filling is dominated if an unused piece could take the place of a shorter one, or
    of two together: what it leaves for the other sequences is then easier to pack.
    ``lengths`` are the lengths in ``counts``, ascending. At most ``nodes`` partial
    fillings are looked at.
    """
    used: dict[int, int] = {}
    chosen: list[int] = []
    visited = 0

    def free(length: int) -> bool:
        return counts.get(length, 0) > used.get(length, 0)

    def dominated(left: int) -> bool:
        for k, a in enumerate(chosen):
            if any(free(x) for x in lengths[bisect_right(lengths, a):bisect_right(lengths, a + left)]):
                return True
            if any(free(a + b) for b in chosen[k + 1:]):
                return True
        return False

    def search(left: int, most: int) -> Iterator[tuple[int, ...]]:
        nonlocal visited
        visited += 1
        if free(left) and left <= most:  # fills the room: nothing beats it from here on
            chosen.append(left)
            used[left] = used.get(left, 0) + 1
            if not dominated(0):
                yield tuple(chosen)
            used[left] -= 1
            chosen.pop()
        fits = False
        for k in range(bisect_right(lengths, min(left, most)) - 1, -1, -1):
            length = lengths[k]
            if not free(length):
                continue
            fits = True
            if length == left:
                continue
            if visited >= nodes:
                return
            chosen.append(length)
            used[length] = used.get(length, 0) + 1
            yield from search(left - length, length)
            used[length] -= 1
            chosen.pop()
        if not fits and not dominated(left):
            yield tuple(chosen)

    if room:
        yield from search(room, room)
    else:
        yield ()


def _best_fit(counts: dict[int, int], lengths: list[int], room: int) -> tuple[int, ...]:
    """The longest piece that fits, again and again."""
    chosen: list[int] = []
    k = bisect_right(lengths, room) - 1
    while k >= 0:
        length = lengths[k]
        if length <= room and counts[length] > chosen.count(length):
            chosen.append(length)
            room -= length
            k = min(k, bisect_right(lengths, room) - 1)
        else:
            k -= 1
    return tuple(chosen)


def _fewest(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For any ``small`` length, pieces that leave less room than it stand alone, other pieces
    of over half a sequence never meet, and what the rest has beyond their room needs more.
    """
    pieces = [(length, n) for length, n in counts.items() if n]
    most = -(-sum(length * n for length, n in pieces) // capacity)
    for small in (length for length, _ in pieces if 2 * length <= capacity):
        alone = sum(n for length, n in pieces if length > capacity - small)
        halves = [(length, n) for length, n in pieces if capacity < 2 * length <= 2 * (capacity - small)]
        rest = sum(length * n for length, n in pieces if small <= length and 2 * length <= capacity)
        rest -= sum((capacity - length) * n for length, n in halves)
        most = max(most, alone + sum(n for _, n in halves) + max(0, -(-rest // capacity)))
    return max(most, sum(n for length, n in pieces if 2 * length > capacity))


def _choices(left: dict[int, int], capacity: int, spare: int) -> Iterator[tuple[int, tuple[int, ...], int]]:
    """Ways to go on with the longest piece: uses, filling and what they waste in all.

    The least wasteful filling comes first, each as often as the pieces and ``spare`` allow;
    then all come again with half as many uses, down to one.
    """
    lengths = sorted(length for length, n in left.items() if n)
    longest = lengths[-1]
    left[longest] -= 1
    found = set(_fillings(left, [x for x in lengths if left[x]], capacity - longest, 200))
    left[longest] += 1
    options = []
    for filling in sorted(((longest, *f) for f in found), key=lambda f: (-sum(f), f)):
        waste = capacity - sum(filling)
        uses = min(left[length] // filling.count(length) for length in set(filling))
        options.append((min(uses, spare // waste) if waste else uses, filling, waste))
    while any(uses for uses, _, _ in options):
        yield from ((uses, filling, waste * uses) for uses, filling, waste in options if uses)
        options = [(uses // 2, filling, waste) for uses, filling, waste in options]


def _complete(counts: dict[int, int], capacity: int, most: int, nodes: int) -> list[tuple[int, tuple[int, ...]]] | None:
    """A packing of ``counts`` into at most ``most`` sequences, or None if none is found
    within ``nodes`` choices: depth first over fillings and their uses, where a branch ends
    as soon as it wastes more than so many sequences can."""
    left = dict(counts)
    spare = most * capacity - sum(length * n for length, n in left.items())
    if spare < 0:
        return None
    taken: list[tuple[int, tuple[int, ...], int]] = []
    open_choices: list[Iterator[tuple[int, tuple[int, ...], int]]] = []
    while any(left.values()):
        open_choices.append(_choices(left, capacity, spare))
        while (choice := next(open_choices[-1], None)) is None or nodes <= 0:
            open_choices.pop()
            if not open_choices or nodes <= 0:
                return None
            uses, filling, waste = taken.pop()
            spare += waste
            for length in filling:
                left[length] += uses
        nodes -= 1
        uses, filling, waste = choice
        taken.append(choice)
        spare -= waste
        for length in filling:
            left[length] -= uses
    return [(uses, filling) for uses, filling, _ in taken]


def fill_sequences(counts: dict[int, int], capacity: int, *, nodes: int = 500, last: int = 40) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings of sequences, with the number of times each is used, that hold all pieces.

    ``counts`` has the number of pieces of each length. The longest piece is completed
    by the undominated filling that wastes least, starting from the best-fit one; the
    filling is used as often as the pieces last. If that takes more sequences than the lengths
    need, the ``last`` of them are packed anew by branch and bound, and if this is not enough,
    all pieces are, with a few thousand choices at most.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    runs: list[tuple[int, tuple[int, ...]]] = []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        room = capacity - longest
        best = _best_fit(left, lengths, room)
        if sum(best) < room:
            for filling in _fillings(left, lengths, room, nodes):
                if sum(filling) > sum(best):
                    best = filling
                    if sum(best) == room:
                        break
        left[longest] += 1
        filling = (longest, *best)
        times = min(left[length] // filling.count(length) for length in set(filling))
        for length in filling:
            left[length] -= times
        runs.append((times, filling))
        lengths = [length for length in lengths if left[length]]
    sequences, fewest = sum(times for times, _ in runs), _fewest(counts, capacity)
    if sequences > fewest:
        runs = _repacked_end(runs, capacity, last)
        sequences = sum(times for times, _ in runs)
    for most in range(fewest, min(sequences, fewest + 3)):
        if better := _complete(counts, capacity, most, nodes=3000):
            return better
    return runs


def _repacked_end(runs: list[tuple[int, tuple[int, ...]]], capacity: int, last: int) -> list[tuple[int, tuple[int, ...]]]:
    """``runs`` with the ``last`` sequences packed into fewer ones, if a way is found."""
    kept, pieces, moved = list(runs), Counter(), 0
    while kept and moved < last:
        times, filling = kept.pop()
        uses = min(times, last - moved)
        moved += uses
        for length in filling:
            pieces[length] += uses
        if times > uses:
            kept.append((times - uses, filling))
    for most in range(_fewest(pieces, capacity), moved):
        if better := _complete(pieces, capacity, most, nodes=2000):
            return kept + better
    return runs


def cut_pieces(docs: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's token ids.

    ``end_id`` follows each text, and a null text is that id alone. A document longer
    than ``capacity`` is cut so that only its first piece is shorter.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = dict(docs.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(token_ids(tokenizer_file).encode(batch.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Rows that share a ``doc_id`` are packed as separate documents.
    """
    pieces = staged(cut_pieces(docs, tokenizer_file, capacity=capacity, end_id=end_id), "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # Pieces of one length are numbered; each place in a filling takes the next ones.
    taken, places, sequence = dict.fromkeys(counts, 0), [], 0
    for times, filling in fill_sequences(counts, capacity):
        offset = 0
        for length in filling:
            places.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    schema = "length long, first long, end long, shift long, offset long"
    table = pieces.sparkSession.createDataFrame(places, schema)
    numbered = with_running_total(
        pieces.withColumns({"_order": F.xxhash64("doc_id", "piece", "ids_crc32"), "_one": F.lit(1).cast("long")}),
        "length", "_order", "_one", "_number", rows=sum(counts.values()))
    # Every use of a new filling exhausts a length, so the places are bounded by the
    # sequence length and not by the number of documents.
    placed = numbered.join(F.broadcast(table), (numbered.length == table.length) & (F.col("_number") >= F.col("first")) & (F.col("_number") < F.col("end")))
    return placed.select("doc_id", "piece", "start", numbered.length, "ids_crc32", (F.col("_number") + F.col("shift")).alias("sequence_id"), "offset")
