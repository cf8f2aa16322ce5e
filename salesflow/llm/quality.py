"""Quality rules with thresholds that adapt to each language and source.

A fixed cut-off that suits prose in one language rejects good text in another. Here a
document is held against the spread of its own group: quantile sketches of each measure
are built per language and source, merged to wider groups where one is small, and turned
into upper fences that documents are joined with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import staged
from salesflow.llm.words import WORD, WORD_GAP

SYMBOLS = "[#*$%&|<>]"


def text_measures(docs: DataFrame, window: int = 5, *, packed_words: int = 1 << 17) -> DataFrame:
    """Counts over every whole text, with ``doc_id, lang, source``.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``; ``n_lines`` with a word
    and ``n_dup_lines`` among them, equal to an earlier one; ``n_repeat_words``, the words
    within runs of ``window`` words that occur more than once in the text. A null text has
    none of these. Texts of more than ``packed_words`` words are counted alike, only slower.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", "lang", "source", text.alias("text"), F.filter(F.split(text, WORD_GAP), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counted = base.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        # The low bits that hold any word position of this text.
        F.expr("shiftleft(1L, length(bin(size(words)))) - 1").alias("places"),
    )

    def run_from(i: Column) -> Column:
        return F.xxhash64(*[F.get("hashes", i + k) for k in range(window)])

    # Each window becomes one long: its hash with the low bits replaced by its position.
    # Sorted, equal windows are neighbours, and no window is held against all others.
    def packed(i: Column) -> Column:
        return run_from(i).bitwiseAND(F.bitwise_not("places")).bitwiseOR(i.cast("long"))

    # The positions in a long text would leave too little of the hash, so they stand beside it.
    starts = F.when(F.size("hashes") >= window, F.sequence(F.lit(0), F.size("hashes") - window)).otherwise(F.array().cast("array<int>"))
    is_long = F.size("hashes") > packed_words
    sorted_runs = counted.withColumns({
        "runs": F.when(~is_long, F.sort_array(F.transform(starts, packed))),
        "long_runs": F.when(is_long, F.sort_array(F.transform(starts, lambda i: F.struct(run_from(i).alias("run"), i.cast("long").alias("place"))))),
    })

    def repeated(run: Column, i: Column) -> Column:
        same = [F.coalesce(F.get("runs", i + step).bitwiseXOR(run).bitwiseAND(F.bitwise_not("places")) == 0, F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]

    def repeated_in_long(run: Column, i: Column) -> Column:
        same = [F.coalesce(F.get("long_runs", i + step)["run"] == run["run"], F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]

    at = F.when(is_long, F.transform(F.filter("long_runs", repeated_in_long), lambda run: run["place"])).otherwise(
        F.transform(F.filter("runs", repeated), lambda run: run.bitwiseAND(F.col("places"))))
    found = sorted_runs.withColumn("at", F.sort_array(at))
    # Overlapping windows share words: each adds those up to the next one's start.
    covered = F.transform("at", lambda p, i: F.least(F.lit(window).cast("long"), F.coalesce(F.get("at", i + 1) - p, F.lit(window).cast("long"))))
    return found.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )


def _measures() -> dict[str, tuple[Column, float]]:
    """Adaptive measures, each with the distance above its group's usual range within
    which a document is never rejected."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols_per_word": (F.col("n_symbols") / words, 0.25),
        "repeated_lines": (F.col("n_dup_lines") / lines, 0.25),
        "word_length": (F.col("word_chars") / words, 4.0),
    }


def upper_fences(measured: DataFrame, *, spread: float = 3.0, least_documents: int = 200) -> DataFrame:
    """An upper fence for every measure of each ``lang, source``.

    The fence lies ``spread`` interquartile ranges and a fixed distance above the upper
    quartile. A group of fewer than ``least_documents`` takes the merged sketches of its
    language, and a small language those of all documents.
    """
    names = list(_measures())
    groups = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names])
    merged = [F.kll_merge_agg_double(m).alias(m) for m in names]
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    everything = languages.agg(*merged)

    def fence(m: str) -> Column:
        sketch = F.when(F.col("g.n") >= least_documents, F.col(f"g.{m}")).when(F.col("l.n") >= least_documents, F.col(f"l.{m}")).otherwise(F.col(f"a.{m}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + spread * (high - low) + _measures()[m][1]).alias(f"most_{m}")

    joined = groups.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(everything.alias("a"), F.lit(True))
    return joined.select(F.col("g.lang").alias("lang"), F.col("g.source").alias("source"), *map(fence, names))


def judge(docs: DataFrame, *, least_words: int = 10, most_repeated: float = 20.0, spread: float = 3.0, least_documents: int = 200) -> DataFrame:
    """Every document's counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated runs. ``kept``: not that, and within every fence of its
    language and source. Null languages and sources are groups of their own, and rows
    that share a ``doc_id`` are judged one by one.
    """
    counts = staged(text_measures(docs), "text-measures")
    measured = counts.withColumns({m: value for m, (value, _) in _measures().items()})
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    fences = upper_fences(measured, spread=spread, least_documents=least_documents)
    within = F.lit(True)
    for m in _measures():
        within = within & (F.col(m) <= F.col(f"most_{m}"))
    same_group = F.col("d.lang").eqNullSafe(F.col("f.lang")) & F.col("d.source").eqNullSafe(F.col("f.source"))
    return measured.alias("d").join(fences.alias("f"), same_group, "left").select(
        "d.doc_id", "d.lang", "d.source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & within).alias("kept"))
