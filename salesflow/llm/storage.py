"""Input tables and intermediate results in the folder that all executors share."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesflow.session import fresh_location

BATCH_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back.

    Later steps then neither repeat the work behind ``df`` nor depend on the
    executors that did it.
    """
    path = fresh_location(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(df: DataFrame, key: str, name: str, **options: str) -> DataFrame:
    """Like ``staged``, in buckets by ``key``: joins on it leave these rows where they are.
    ``options`` are those of the Parquet writer."""
    spark = df.sparkSession
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"placed_{uuid.uuid4().hex}"
    path = fresh_location(spark, f"llm/{name}")
    df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).options(path=path, **options).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name; the files stay for ``rows``
    return rows


def release_memory() -> None:
    """Give back what this Python worker has freed but not returned.

    Workers are used again by later tasks, also of other stages, and otherwise keep the
    most that any of them ever needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches of a few megabytes.

    A task and its Python worker hold several batches at once, and texts are long enough
    to fill Spark's usual ones. The limit stays set for the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)
