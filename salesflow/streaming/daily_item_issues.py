"""Running daily issued quantity per product, updated as stock logs arrive.

Stock-moving logs of deliveries and invoices are summed per product and posting
day in streaming state, late postings included: a log posted weeks ago still
updates its own day. Each micro-batch emits the new totals of the products and days
it touched. They are upserted into a table partitioned by day, which holds one row for
each product and day; only the touched days are rewritten, and a replayed batch writes
the same rows again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators.lots import DELIVERY_DOC, INVOICE_DOC, STOCK_MOVED
from salesflow.sources import files
from salesflow.sources.tables import Tables
from salesflow.streaming.common import read_sink, run_to_end, use_rocksdb_state

DAILY_DDL = "item_code string, day date, issued_qty decimal(38,6), transactions bigint"


def daily_totals(logs: DataFrame) -> DataFrame:
    """Issued quantity and transaction count per product and posting day."""
    return (
        logs.where((F.col("stock_effect") == STOCK_MOVED) & F.col("apply_type").isin(DELIVERY_DOC, INVOICE_DOC))
        .groupBy("item_code", F.to_date("log_date").alias("day"))
        .agg(F.sum("doc_qty").cast("decimal(38,6)").alias("issued_qty"),
             F.count(F.lit(1)).cast("bigint").alias("transactions"))
    )


def upsert(totals: DataFrame, table: str, batch_id: int) -> None:
    """Replace the stored rows of the given products and days, and keep all others.

    The touched days are first written in full to a place of their own and only then
    replaced. If a run stops in between, the replayed batch finds them there.
    """
    spark, ready = totals.sparkSession, f"{table}_ready/{batch_id}"
    columns = ("item_code", "issued_qty", "transactions", "day")
    found = files.exists(spark, f"{ready}/_SUCCESS")
    if not found:
        totals = totals.select(*columns).persist(StorageLevel.DISK_ONLY)
        same = F.col("old.item_code").eqNullSafe(F.col("new.item_code")) & F.col("old.day").eqNullSafe(F.col("new.day"))
        days = totals.select(F.col("day").alias("touched")).distinct()
        old = read(spark, table).join(days, F.col("day").eqNullSafe(F.col("touched")), "left_semi")
        kept = old.alias("old").join(totals.alias("new"), same, "left_anti").select(*columns)
        kept.unionByName(totals).write.mode("overwrite").parquet(ready)
        totals.unpersist()
    (spark.read.schema(DAILY_DDL).parquet(ready).select(*columns).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    if not found:
        files.remove(spark, ready)


def start(logs: DataFrame, table: str, checkpoint: str, *, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    use_rocksdb_state(logs.sparkSession)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, batch_id)

    writer = (daily_totals(logs).writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read(spark: SparkSession, table: str) -> DataFrame:
    """Current daily totals, one row for each product and day."""
    return read_sink(spark, table, DAILY_DDL).select("item_code", "day", "issued_qty", "transactions")


def run(tables: Tables, location: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    table, checkpoint = f"{location}/daily_item_issues", f"{location}/_checkpoint"
    run_to_end(start(tables.stream("stock_log", max_files_per_trigger=max_files_per_trigger), table, checkpoint))
    return read(tables.spark, table)
