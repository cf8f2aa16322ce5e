"""Running totals and exact shares of decimal amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.schema import SUM


def running_total(df: DataFrame, keys: list[str], chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one.

    Rows are ordered by ``chunk`` (NULL first), then ``order``, which must tell a chunk's rows
    apart. Only the chunks' totals are summed over a whole key, and the rows within their
    chunk, so a key that holds much of the table is shared by many tasks.
    """
    parts = [*keys, chunk]
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(*parts).agg(F.sum(value).cast(SUM).alias("_total")).select(
        *(F.col(c).alias(f"_key_{c}") for c in parts),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).cast(SUM).alias("_before"))
    same = F.lit(True)
    for c in parts:
        same = same & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    within = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.withColumn("_within", F.sum(value).over(within)).join(before, same, "inner")
    return summed.select(*df.columns, (F.col("_before") + F.col("_within")).cast(SUM).alias(name))


def _units(amount: Column) -> Column:
    """An amount with six decimals as a whole number of millionths."""
    return (amount * 1_000_000).cast("decimal(38,0)")


def exact_share(amount: Column, part: Column, whole: Column, decimals: int = 6) -> Column:
    """``amount * part / whole`` rounded once, half away from zero, to at most six ``decimals``.

    Decimal division rounds its quotient before anyone can round the result, so the share is
    worked out in whole numbers. ``part`` and ``whole`` must not be negative.
    """
    step = 10 ** (6 - decimals)
    top = F.abs(_units(amount)) * _units(part) * 2
    bottom = (_units(whole) * step).cast("decimal(38,0)")
    steps = F.call_function("div", (top + bottom).cast("decimal(38,0)"), (bottom * 2).cast("decimal(38,0)"))
    return (F.signum(amount).cast("int") * steps.cast("decimal(20,0)") * F.lit(step).cast("decimal(7,0)")
            * F.lit("0.000001").cast("decimal(7,6)")).cast(SUM)
