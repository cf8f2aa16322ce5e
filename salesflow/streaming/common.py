"""Shared pieces of the streaming jobs: triggers, sinks written once per micro-batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
# Keep large, long-lived streaming state (seen rows, running totals) in RocksDB,
# which holds it off the JVM heap and on local disk between checkpoints.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        # Checkpoint only the changes of each batch instead of whole state snapshots.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch as the ``batch_id`` partition of ``path``.

    Replaying a batch after a failure overwrites the same partition, so every batch
    lands exactly once however often it is retried.
    """
    from pyspark.sql import functions as F

    (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows a stream has written under ``path``, none if it has not begun.

    Only a folder that does not exist reads as empty; any other failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All micro-batches written under ``path``."""
    return read_sink(spark, path, f"{schema_ddl}, {BATCH_COLUMN} long")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {exc}")
