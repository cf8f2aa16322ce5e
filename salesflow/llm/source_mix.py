"""Mix sources to target weights by weighted fair queueing.

Every source gets a target number of words. Its shuffled documents are served one after
another, and each gets a virtual finish time: the source's words so far, divided by the
source's target. Documents of all sources, sorted by finish time, interleave in the
wanted proportions from the first to the last. As the targets add up to the budget, the
budget is used up at virtual time 1 exactly, which is where the mix is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.running import with_running_total
from salesflow.llm.storage import staged
from salesflow.llm.words import WORD, WORD_GAP


def text_size() -> Column:
    """Words of ``text``; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """``source, source_no, source_size, target`` for rows of ``source, size``.

    ``weights`` repeat over the sources in code-point order, null last. They share
    ``budget`` times all words. No target exceeds ``repeats`` times its source's size;
    what a source can't use is shared by weight among the others.
    """
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sources.withColumn("source_no", F.row_number().over(named)).withColumn("weight", weight)
    # Filling all sources in proportion to weight, the one with the least room for its
    # weight is full first. The level is what a unit of weight gets once the sources
    # before this one are full; it peaks where no further source is full.
    room = F.col("source_size") * repeats
    filling = Window.orderBy(room / F.col("weight"), "source_no")
    total = F.sum("source_size").over(Window.partitionBy()) * budget
    full_before = F.coalesce(F.sum(room).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = sources.withColumn("level", (total - full_before) / weight_left)
    level = F.max("level").over(Window.partitionBy())
    return levelled.select("source", "source_no", "source_size", F.least(room.cast("double"), level * F.col("weight")).alias("target"))


def taken(epoch: int) -> Column:
    """Words that the mix takes of a document when its source is served for the
    ``epoch``-th time."""
    rest = F.floor("target") - F.col("before") - F.col("source_size") * epoch
    return F.greatest(F.lit(0), F.least(F.col("size"), rest)).cast("long")


def plan_mix(sized: DataFrame, targets: DataFrame, *, rows: int, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``before``, the words of the source served
    before the document, to rows of ``doc_id, source, size``."""
    known = sized.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    shuffled = known.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    return with_running_total(shuffled, "source_no", "_order", "size", "before", rows=rows).drop("_order", "source_no")


def taken_words(docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document.

    Rows that share a ``doc_id`` are separate documents.
    """
    sized = docs.select("doc_id", "source", text_size().alias("size"))
    plan = plan_mix(sized, source_targets(sized, weights, budget, repeats), rows=docs.count(), seed=seed)
    return plan.select("doc_id", "size", "source_size", "target", sum((taken(k) for k in range(1, repeats)), taken(0)).alias("taken"))


def mix(docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """The mixed documents in mixing order, with the columns of ``docs``.

    A source whose target exceeds its size is served again, so a document appears up to
    ``repeats`` times. The last document of each source is cut where the target is
    reached. Documents without words are left out, and so are sources that hold no others.
    """
    sized = docs.select("doc_id", "text", "lang", "source", text_size().alias("size"))
    # Written down, the few targets have a known size, and the texts can stay where they are
    # when they meet them.
    targets = staged(source_targets(sized.select("source", "size"), weights, budget, repeats), "source-targets")
    plan = plan_mix(sized, targets, rows=docs.count(), seed=seed)
    served = plan.withColumn("serving", F.explode(F.array(*[
        F.struct(taken(k).alias("taken"), F.try_divide(F.col("before") + F.col("size") + F.col("source_size") * k, "target").alias("finish"))
        for k in range(repeats)]))).select("*", "serving.*").where("taken > 0")
    words = F.filter(F.split("text", WORD_GAP), lambda w: w != "")
    cut = F.when(F.col("taken") == F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, F.col("taken").cast("int")), " "))
    ordered = served.withColumn("text", cut).orderBy("finish", "doc_id")
    return ordered.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
