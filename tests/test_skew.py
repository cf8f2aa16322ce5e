"""Hot keys: rows with a NULL join key are spread over the shuffle, not piled up."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesflow.functions import left_join


def test_null_keys_spread_and_stay_unmatched(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.range(30_000).select(
            F.col("id").alias("row_id"),
            F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 1000).alias("doc"),
        )
        right = spark.range(1000).select(F.col("id").alias("r_doc"), (F.col("id") * 10).alias("payload"))
        joined = left_join(left, right, [("doc", "r_doc")])
        per_part = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
        largest = max(r["count"] for r in per_part)
        # 8 shuffle partitions: a third of the rows in one of them would exceed this.
        assert largest < 0.25 * 30_000, per_part
        rows = joined.where(F.col("doc").isNull()).select("payload").distinct().collect()
        assert [r.payload for r in rows] == [None]
        assert joined.count() == 30_000
        assert joined.where(F.col("payload") == F.col("doc") * 10).count() == 20_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32m")


def test_hot_key_is_salted_and_still_matches_exactly(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # A third of the left rows share key 0; the right side holds two rows for it.
        left = spark.range(30_000).select(
            F.col("id").alias("row_id"),
            F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 1000 + 1).alias("doc"),
        )
        right = spark.range(1001).select(F.col("id").alias("r_doc"), F.col("id").alias("payload")).unionByName(
            spark.createDataFrame([(0, -1)], "r_doc long, payload long"))
        salted = left_join(left, right, [("doc", "r_doc")], hot=(F.col("doc") == 0, F.col("r_doc") == 0))
        plain = left.join(right, F.col("doc") == F.col("r_doc"), "left")
        assert sorted(salted.collect()) == sorted(plain.collect())
        per_part = salted.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert max(r["count"] for r in per_part) < 0.25 * salted.count(), per_part
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32m")
