"""Keep the lot-movement table current as stock log lines arrive.

Each micro-batch of new lot lines is joined to the stock log headers read afresh,
so headers written since the stream started are seen; only headers within the
batch's log-id range are read. Zero quantities are
dropped and issues read positive, exactly as the batch lot movements. Batches
land as partitions of the sink, rewritten whole on replay, and the checkpoint
records which files were consumed, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.sources.tables import Tables
from salesflow.streaming.common import BATCH_COLUMN, read_batches, run_to_end, write_batch_partition

MOVEMENT_DDL = ("header_log_id bigint, doc_id bigint, log_id bigint, item_code string, "
                "issued_qty decimal(19,6), lot_id bigint")


def movements_of(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lot movements of the given lot lines (stream or batch) against stock log headers."""
    header = headers.select(F.col("log_id").alias("header_log_id"), "doc_id")
    moving = lines.where(F.col("quantity") != 0).select(
        "log_id", "item_code", (-F.col("quantity")).alias("issued_qty"), "lot_id"
    )
    return moving.join(header, F.col("log_id") == F.col("header_log_id"), "inner").select(
        "header_log_id", "doc_id", "log_id", "item_code", "issued_qty", "lot_id"
    )


def start(lines: DataFrame, headers: Callable[[], DataFrame], sink: str, checkpoint: str, *,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining lot movements at ``sink`` from the stream ``lines``.

    ``headers`` returns the current stock log headers; it is called once per batch.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lo, hi = batch.agg(F.min("log_id"), F.max("log_id")).first()
            if lo is None:
                return
            # Log ids are assigned in entry order, so the headers a batch needs lie in
            # its id range; the range filter reaches the Parquet row-group statistics
            # instead of scanning every header for every batch.
            needed = headers().where(F.col("log_id").between(lo, hi))
            write_batch_partition(movements_of(batch, needed), batch_id, sink)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read(spark, sink: str) -> DataFrame:
    """The maintained lot movements."""
    return read_batches(spark, sink, MOVEMENT_DDL).drop(BATCH_COLUMN)


def run(tables: Tables, location: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every lot line available now into ``{location}/movements``."""
    sink, checkpoint = f"{location}/movements", f"{location}/_checkpoint"
    query = start(tables.stream("stock_log_line", max_files_per_trigger=max_files_per_trigger),
                  lambda: Tables(tables.spark, tables.root, layout=tables.layout).stock_log,
                  sink, checkpoint)
    run_to_end(query)
    return read(tables.spark, sink)
