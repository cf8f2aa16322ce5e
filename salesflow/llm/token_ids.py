"""Token ids of texts, as the ``tokenizers`` library gives them."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

# White space with the word after it. Byte-level BPE never joins a word with the
# white space behind it, so these chunks can be encoded on their own. The control
# characters 1C-1F are white space to Python but not to the tokenizer.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


class TokenIds:
    """Encodes texts without adding special tokens.

    With a byte-level BPE vocabulary, each distinct chunk of white space and word is
    encoded once and remembered, up to ``memo_size`` chunks at a time; those not met for
    long are forgotten first. Any other vocabulary encodes whole texts.
    """

    def __init__(self, tokenizer_file: str, memo_size: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        before = spec.get("pre_tokenizer") or {}
        added = [t["content"] for t in spec.get("added_tokens", ()) if not (t["lstrip"] or t["rstrip"] or t["single_word"])]
        self.chunked = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not spec.get("normalizer") and spec["model"]["type"] == "BPE"
            and len(added) == len(spec.get("added_tokens", ())) > 0 and not any(re.search(r"\s", a) for a in added)
        )
        self.added = added
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.memo_size = memo_size
        if self.chunked:  # such a vocabulary spells every byte as one character
            self.token_bytes = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, np.int64)
            for token, k in self.tokenizer.get_vocab().items():
                self.token_bytes[k] = len(token)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> None:
        """Encodes new chunks, all words behind white space as one text."""
        odd = [c for c in chunks if any(a in c for a in self.added)]
        if odd:
            self.memo.update(zip(odd, self._whole(odd)))
            chunks = list(set(chunks).difference(odd))
        words = [c for c in chunks if c[0] in " \n" and not c[-1].isspace()]
        if self._learn_words(words):
            chunks = list(set(chunks).difference(words))
        if chunks:
            self._learn_parted(chunks)

    def _learn_words(self, words: list[str]) -> bool:
        """Encodes words as they would follow each other in a text; their bytes tell whose
        tokens are whose. False if the tokens don't spell the words exactly."""
        if not words:
            return True
        raw = self._whole(["".join(words)])[0]
        spelled = np.cumsum(self.token_bytes[np.frombuffer(raw, "<u4")])
        wanted = np.cumsum([len(w.encode()) for w in words])
        ends = np.searchsorted(spelled, wanted)
        if len(spelled) == 0 or spelled[-1] != wanted[-1] or not np.array_equal(spelled[ends], wanted):
            return False
        ends = ((ends + 1) * 4).tolist()
        self.memo.update(zip(words, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        return True

    def _learn_parted(self, chunks: list[str]) -> None:
        """Encodes any chunks in one call, parted by an added token."""
        mark = self.added[0]
        ids = np.frombuffer(self._whole([mark.join(chunks)])[0], "<u4")
        cuts = np.flatnonzero(ids == self.tokenizer.token_to_id(mark))
        raw = ids.tobytes()
        starts, ends = np.r_[0, cuts + 1] * 4, np.r_[cuts, len(ids)] * 4
        self.memo.update(zip(chunks, map(raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.chunked:
            return self._whole(texts)
        parts = [_CHUNK.findall(t) for t in texts]
        new = set(filterfalse(self.memo.__contains__, chain.from_iterable(parts)))
        if len(self.memo) + len(new) > self.memo_size // 2:
            self.older, self.memo = self.memo, {}
            new = set(chain.from_iterable(parts))
        known = new & self.older.keys()
        self.memo.update(zip(known, map(self.older.__getitem__, known)))
        self._learn(list(new - known))
        return [b"".join(map(self.memo.__getitem__, p)) for p in parts]


@lru_cache(maxsize=2)
def token_ids(tokenizer_file: str) -> TokenIds:
    """The encoder of a vocabulary file, kept for the life of a worker process."""
    return TokenIds(tokenizer_file)
