"""Ingest invoice lines continuously, dropping exact repeats of rows already received.

The de-duplication state holds one entry per distinct row (all columns, NULLs
equal), kept in the RocksDB state store and checkpointed with the stream's
progress. Rows that repeat a key with other content are different rows and all
kept. The file sink commits each batch atomically through its own log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesflow import schema as S
from salesflow.sources.tables import Tables
from salesflow.streaming.common import run_to_end, use_rocksdb_state


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The stream of invoice lines with exact repeats removed."""
    return lines.dropDuplicates(S.INVOICE_LINE.fieldNames())


def start(lines: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    use_rocksdb_state(lines.sparkSession)
    writer = (distinct_lines(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start(sink)


def read(spark, sink: str) -> DataFrame:
    return spark.read.schema(S.INVOICE_LINE).parquet(sink)


def run(tables: Tables, location: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, checkpoint = f"{location}/invoice_lines", f"{location}/_checkpoint"
    run_to_end(start(tables.stream("invoice_line", max_files_per_trigger=max_files_per_trigger), sink, checkpoint))
    return read(tables.spark, sink)
