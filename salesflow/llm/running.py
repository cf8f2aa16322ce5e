"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, group: str, order: str, value: str, name: str, *, rows: int, bucket_rows: int = 2048) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come before this one.

    ``order`` must be a 64-bit hash, so that it cuts every group into even buckets of
    about ``bucket_rows`` of the ``rows`` rows. Only bucket totals are summed over a
    whole group; the rows themselves are summed within their bucket, so a group that
    holds most rows is still shared by many tasks.
    """
    buckets = max(64, -(-rows // bucket_rows))
    df = df.withColumn("_bucket", F.floor((F.col(order) / 2.0**64 + 0.5) * buckets))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        df.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
        .select(group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    )
    ties = [c for c, kind in df.dtypes if c not in (group, order, "_bucket") and kind in ("bigint", "int")]
    within = Window.partitionBy(group, "_bucket").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.join(totals, [group, "_bucket"]).withColumn(name, F.col("_before") + F.sum(value).over(within) - F.col(value))
    return summed.drop("_bucket", "_before")
