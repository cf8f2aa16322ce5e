"""Document operators against direct computations, on small made-up texts.

The rows include null and empty texts, null ids, repeated rows and ids, a long text, and
columns named like those that the operators use inside.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesflow.llm import (
    language, near_duplicates, packing, quality, repeated_passages, source_mix, token_counts, token_store,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row long, size long, path string, text_hash string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    """Made-up documents: random words of two invented languages, and odd cases."""
    draw = random.Random(5)
    syllables = {"xa": ["ba", "ku", "ti", "ro"], "xb": ["zö", "shé", "wy", "qu"]}

    def words(lang: str, n: int) -> list[str]:
        return ["".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(n)]

    rows = [(k, " ".join(words(lang, draw.randint(12, 90))), lang, f"s{k % 4}") for k, lang in enumerate(["xa", "xb"] * 30)]
    passage, base = " ".join(words("xa", 60)), words("xb", 200)
    for k in range(4):
        rows.append((100 + k, " ".join(words("xa", 20)) + "\n" + passage + "  " + " ".join(words("xa", 15)), "xa", "s1"))
        rows.append((110 + k, " ".join([*base[:50 * k], "Edit", *base[50 * k + 1:]]), "xb", None))
    return rows + [
        (200, None, "xa", "s1"), (201, "", None, None), (202, " \n\t ", "xa", "s2"), (203, "1 2 3 !?", "xb", "s2"), (204, "ba", "xa", "s3"),
        (None, "ba ku ti", "xa", "s3"), (205, " ".join(words("xb", 12_000)), "xb", "s0"), (206, "same words here", "xa", "s0"),
        (206, "same words here", "xa", "s0"), (206, "other words", "xa", "s0"), (207, "a  b\r\n\n c<|endoftext|> d's  x\x1cy. .", "xa", "s0"),
        (208, "### $$$ " * 40, "xa", "s0"),
    ]


ROWS = _texts()


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 0, 7, 7, "p", "h") for i, t, lang, source in rows], COLUMNS)


@pytest.fixture(scope="module")
def docs(spark):
    return _frame(spark, ROWS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _rows(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


def _expected(make) -> list[str]:
    return sorted(str(make(i, t or "")) for i, t, *_ in ROWS)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_token_counts_equal_the_library(docs, empty, library):
    counts = token_counts.count_tokens(docs, VOCABULARY)
    assert _rows(counts) == _expected(lambda i, t: (i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)))
    assert token_counts.count_tokens(empty, VOCABULARY).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_under_other_vocabularies(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = lambda t: len(model.encode(t))
    else:
        own = Tokenizer.from_file(path)
        size = lambda t: len(own.encode(t, add_special_tokens=False).ids)
    assert _rows(token_counts.count_tokens(docs, path).drop("n_bytes")) == _expected(lambda i, t: (i, size(t)))


def test_token_store_returns_what_was_encoded(spark, docs, empty, library, scratch):
    token_store.write_store(docs, f"{scratch}/store", VOCABULARY)
    stored = token_store.read_store(spark, f"{scratch}/store").orderBy("start").collect()
    ids = lambda t: np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4").tobytes()
    assert sorted(str((r.doc_id, bytes(r.ids))) for r in stored) == _expected(lambda i, t: (i, ids(t)))
    known = [r.doc_id for r in stored if r.doc_id is not None]
    assert known == sorted(known)
    assert [r.start for r in stored] == np.cumsum([0, *(r.n_tokens for r in stored)])[:-1].tolist()
    one = token_store.read_store(spark, f"{scratch}/store", [110]).collect()
    assert [(r.doc_id, bytes(r.ids)) for r in one] == [(110, ids(dict((i, t) for i, t, *_ in ROWS)[110]))]
    token_store.write_store(empty, f"{scratch}/empty", VOCABULARY)
    assert token_store.read_store(spark, f"{scratch}/empty").count() == 0


def test_packed_pieces_fill_sequences_without_gaps(docs, empty, library):
    packed = packing.pack(docs, VOCABULARY, capacity=256).collect()
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist() and sum(n for _, n in pieces) <= 256
    want = Counter()
    for i, t, *_ in ROWS:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 256 + 1
        for k, end in enumerate(range(first, len(ids) + 1, 256)):
            start = max(0, end - 256) if k else 0
            want[i, k, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    assert len(sequences) <= -(-sum(r.length for r in packed) // 256) + 1
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_branch_and_bound_beats_best_fit():
    # Best fit takes 7 + 3 first and then needs a third sequence.
    counts = {7: 1, 5: 2, 3: 1}
    assert sum(n for n, _ in packing.fill_sequences(counts, 10)) == 2
    # The longest pieces must leave their nearest fit to others, a thousand times over.
    counts = {1280: 1000, 768: 2000, 512: 1000, 400: 1000, 368: 1000}
    assert sum(n for n, _ in packing.fill_sequences(counts, 2048)) == 2000
    draw = random.Random(3)
    for _ in range(30):
        cuts = [sorted(draw.sample(range(1, 100), 3)) for _ in range(8)]  # eight full sequences
        pieces = Counter(b - a for c in cuts for a, b in zip([0, *c], [*c, 100]))
        runs = packing.fill_sequences(dict(pieces), 100)
        assert sum((Counter({x: n * f.count(x) for x in set(f)}) for n, f in runs), Counter()) == pieces
        assert 8 <= sum(n for n, _ in runs) <= 9


def test_mix_meets_its_targets(docs, empty):
    taken = source_mix.taken_words(docs).join(docs.select("doc_id", "source").dropDuplicates(["doc_id"]), "doc_id").collect()
    assert source_mix.taken_words(docs).count() == len(ROWS)
    assert all(0 <= r.taken <= 2 * r["size"] for r in taken)
    sizes = Counter()
    for _, t, _, source in ROWS:
        sizes[source] += len(WORD.findall(t or ""))
    names, weights = sorted(s for s in sizes if s) + [None], {}
    for k, name in enumerate(names):
        weights[name] = (3, 1, 2)[k % 3]
    targets, left = {}, 1.5 * sizes.total()
    while True:  # fill what is above its limit, share the rest anew
        open_ = [s for s in names if s not in targets]
        share = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if share * weights[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        if not full:
            break
    targets |= {s: share * weights[s] for s in names if s not in targets}
    for r in taken:
        assert r.target == pytest.approx(targets[r.source])
    mixed = source_mix.mix(docs).collect()
    words = Counter()
    for r in mixed:
        words[r.source] += len(WORD.findall(r.text))
    assert all(words[s] == pytest.approx(targets[s], abs=1) for s in names)
    assert source_mix.taken_words(empty).count() == source_mix.mix(empty).count() == 0


def test_quality_counts_and_verdicts(docs, empty):
    def counts(i, t):
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        return i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated)

    judged = quality.judge(docs)
    assert _rows(judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == _expected(counts)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert all(kept[k] for k in range(60)) and not kept[208] and not kept[200]
    assert quality.judge(empty).count() == 0


def test_language_of_unseen_texts(docs, empty):
    filters = language.learn(docs.where("doc_id % 5 > 0"))
    found = {r.doc_id: r for r in language.predict(docs, filters).collect()}
    assert all(found[k].lang_pred == ("xa", "xb")[k % 2] and found[k].score > 0.8 for k in range(0, 60, 5))
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (200, 201, 202, 203))
    assert {r.lang_pred for r in language.predict(docs, language.learn(empty)).collect()} == {"und"}
    assert language.predict(empty, filters).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(docs, empty, size):
    sets = []
    for _, t, *_ in ROWS:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((ROWS[k][0] for k in range(len(ROWS)) if group[k] == g and ROWS[k][0] is not None), default=None) for g in group}
    want = sorted(str((ROWS[k][0], len(sets[k]), least[g], ROWS[k][0] == least[g])) for k, g in enumerate(group))
    assert _rows(near_duplicates.near_duplicates(docs, size=size)) == want
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_row_stays_of_each_near_duplicate_group(spark):
    """Made-up rows that share an id, or have none, but differ in text."""
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(80)) for name in "abcd")
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, c + " end"), (9, d), (None, ""), (None, ""), (5, None)]
    docs = _frame(spark, [(i, t, "xa", "s0") for i, t in rows]).repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").select("doc_id", "text")
    assert _rows(kept) == sorted(map(str, [(None, a), (None, b), (7, c), (7, d), (None, ""), (None, ""), (5, None)]))


def test_unrelated_long_texts_share_no_minwise_values(spark):
    texts = [(k, " ".join(f"{k}w{n}" for n in range(100_000))) for k in range(2)]
    a, b = (np.frombuffer(r.minwise, np.uint8).reshape(2, -1) for r in near_duplicates.signatures(spark.createDataFrame(texts, "doc_id long, text string"), 4).collect())
    assert (a == b).all(axis=0).sum() <= 1


@pytest.mark.parametrize("block", [1000, 12])
def test_large_nodes_are_compared_in_whole(spark, block):
    """Made-up sketches: only one class of a large linked group is like class 100."""
    like, unlike = bytes(256), bytes(range(1, 129)) * 2
    classes = spark.createDataFrame([(k, 50, bytearray(like if k in (37, 100) else unlike)) for k in (*range(60), 100)], "vertex long, n_shingles long, minwise binary")
    nodes = classes.select("vertex", F.lit(5).cast("long").alias("path"))
    groups = spark.createDataFrame([(k, 0) for k in range(60)], "node long, component long")
    assert _rows(near_duplicates.pairs_between(classes, nodes, groups, 0.8, block=block)) == ["(100, 37)"]


@pytest.mark.parametrize("block", [1000, 12])
def test_near_copies_that_miss_the_similarity_make_no_pairs(spark, block):
    """Made-up classes with equal sketches: the sets of 0 to 19 are equal, all others share 3 of 5 shingles."""
    classes = spark.createDataFrame([(k, 4, bytearray(256)) for k in range(60)], "vertex long, n_shingles long, minwise binary")
    full = spark.createDataFrame([(k, [1, 2, 3, 4 if k < 20 else 10 + k]) for k in range(60)], "vertex long, shingles array<long>")
    nodes = classes.select("vertex", F.lit(5).cast("long").alias("path"))
    alone = spark.createDataFrame([], "node long, component long")
    links = near_duplicates.pairs_between(classes, nodes, alone, 0.8, full=full, block=block)
    assert {r.node for r in near_duplicates.components(links).where("component = 0").collect()} == set(range(20))
    assert links.where("a >= 20 OR b >= 20").count() == 0
    assert links.count() < (20 if block == 1000 else 190)


@pytest.mark.parametrize("group_size", [20_000, 2])
def test_removed_passages_equal_all_windows(docs, empty, group_size):
    split = [(t or "").encode().split() for _, t, *_ in ROWS]
    windows = Counter(tuple(w[k:k + 35]) for w in split for k in range(len(w) - 34))

    def digest(i, w):
        gone = {k + j for k in range(len(w) - 34) if windows[tuple(w[k:k + 35])] > 1 for j in range(35)}
        return i, len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest()

    cleaned = repeated_passages.without_repeats(docs, passage=35, group_size=group_size).collect()
    got = sorted(str((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(b" ".join(r.text.encode().split())).hexdigest())) for r in cleaned)
    assert got == sorted(str(digest(i, w)) for (i, *_), w in zip(ROWS, split))
    assert all(r.text == (dict((i, t) for i, t, *_ in ROWS)[r.doc_id] or "") for r in cleaned if not r.n_removed and r.doc_id != 206)
    assert repeated_passages.without_repeats(empty).count() == 0
