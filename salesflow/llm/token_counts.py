"""Token counts of texts without encoding most of them.

Byte-level BPE cuts a text into pre-tokens (a word with the space before it, a number,
a run of signs) and merges each on its own. Many vocabulary entries, encoded alone, give
just themselves; a pre-token equal to such an entry is one token, and no merging is
needed to know it. Only other pre-tokens are merged, each distinct one once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import map_batches
from salesflow.llm.token_ids import token_ids
from salesflow.llm.words import slices

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def whole_tokens(tokenizer_file: str) -> frozenset[str]:
    """The vocabulary strings that are one pre-token and encode alone as one token.

    Proven by encoding each; entries that are no valid text by themselves are left out.
    """
    encoder = token_ids(tokenizer_file)
    vocabulary = encoder.tokenizer.get_vocab_size()
    texts = [encoder.tokenizer.decode([i], skip_special_tokens=False) for i in range(vocabulary)]
    texts = [t for t in texts if "�" not in t and PRE_TOKEN.fullmatch(t) and not any(a in t for a in encoder.added)]
    encoded = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)


class _Counter:
    """Counts the tokens of texts under one byte-level BPE vocabulary."""

    def __init__(self, tokenizer_file: str, whole: frozenset[str], memo_size: int = 500_000):
        self.encoder, self.whole, self.memo_size = token_ids(tokenizer_file), whole, memo_size
        self.counts = dict.fromkeys(whole, 1)
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.encoder.added, key=len, reverse=True))))

    def _merge(self, pre_tokens: set[str]) -> None:
        """Merges the pre-tokens that are no whole token, all in one call."""
        new = list(pre_tokens)
        mark = self.encoder.added[0]
        ids = np.array(self.encoder.tokenizer.encode_batch_fast([mark.join(new)], add_special_tokens=False)[0].ids)
        cuts = np.flatnonzero(ids == self.encoder.tokenizer.token_to_id(mark))
        self.counts.update(zip(new, (np.diff(np.r_[-1, cuts, len(ids)]) - 1).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        # A special string inside a text is one token and parts the text around it.
        marks = [len(self.marks.findall(t)) for t in texts]
        parts = [
            PRE_TOKEN.findall(t) if not n else list(chain.from_iterable(map(PRE_TOKEN.findall, self.marks.split(t))))
            for t, n in zip(texts, marks)
        ]
        distinct = set(chain.from_iterable(parts))
        new = distinct.difference(self.counts)
        if len(self.counts) + len(new) > self.memo_size:
            self.counts = dict.fromkeys(self.whole, 1)
            new = distinct.difference(self.whole)
        if new:
            self._merge(new)
        return [n + sum(map(self.counts.__getitem__, p)) for n, p in zip(marks, parts)]


@lru_cache(maxsize=1)
def _counter(tokenizer_file: str, whole: frozenset[str]) -> _Counter:
    return _Counter(tokenizer_file, whole)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text; null counts as empty.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a ``.model`` file
    of sentencepiece. The whole-token shortcut holds for byte-level BPE; texts under any
    other vocabulary are encoded in full. Rows that share a ``doc_id`` keep a row each.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    pieces = tokenizer_file.endswith(".model")
    shortcut = not pieces and token_ids(tokenizer_file).chunked
    # At most one entry for each string of the vocabulary.
    whole = spark.sparkContext.broadcast(whole_tokens(tokenizer_file) if shortcut else frozenset())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pieces:
            model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            if pieces:
                counts = [len(ids) for ids in model.encode(texts, num_threads=1)]
            elif shortcut:
                counts = _counter(tokenizer_file, whole.value).count(texts)
            else:
                counts = [len(ids) // 4 for ids in token_ids(tokenizer_file).encode(texts)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": pa.array(counts, pa.int64())})

    sized = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_batches(sized, counted, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long")
