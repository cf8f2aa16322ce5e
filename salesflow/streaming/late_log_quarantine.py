"""Route stock logs entered more than a week after posting to a quarantine table.

Every micro-batch is split once: logs whose entry lags their posting by more
than ``max_lag_days`` whole days go to the quarantine table, the rest to the
clean table. Both land as the batch's partition, rewritten whole on replay, so a
restart from the checkpoint neither loses nor repeats a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow import schema as S
from salesflow.operators.checks import lag_days
from salesflow.sources.tables import Tables
from salesflow.streaming.common import BATCH_COLUMN, read_batches, run_to_end, write_batch_partition

MAX_LAG_DAYS = 7
QUARANTINE_COLUMNS = ("log_id", "doc_id", "apply_type", "item_code", "log_date", "created_at", "lag_days")
QUARANTINE_DDL = ("log_id bigint, doc_id bigint, apply_type int, item_code string, log_date timestamp_ntz, "
                  "created_at timestamp_ntz, lag_days int")


def start(logs: DataFrame, clean: str, quarantine: str, checkpoint: str, *, max_lag_days: int = MAX_LAG_DAYS,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("lag_days", lag_days()).persist()
        try:
            late = F.col("lag_days") > max_lag_days
            write_batch_partition(tagged.where(late).select(*QUARANTINE_COLUMNS), batch_id, quarantine)
            write_batch_partition(tagged.where(~late | F.col("lag_days").isNull()).select(
                *S.STOCK_LOG.fieldNames(), "lag_days"), batch_id, clean)
        finally:
            tagged.unpersist()

    writer = logs.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_quarantine(spark, path: str) -> DataFrame:
    return read_batches(spark, path, QUARANTINE_DDL).select(*QUARANTINE_COLUMNS)


def read_clean(spark, path: str) -> DataFrame:
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.STOCK_LOG.fields) + ", lag_days int"
    return read_batches(spark, path, ddl).drop(BATCH_COLUMN)


def run(tables: Tables, location: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    clean, quarantine = f"{location}/clean", f"{location}/quarantine"
    run_to_end(start(tables.stream("stock_log", max_files_per_trigger=max_files_per_trigger),
                     clean, quarantine, f"{location}/_checkpoint"))
    return read_quarantine(tables.spark, quarantine)
