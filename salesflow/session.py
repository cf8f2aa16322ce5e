"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the reports are tuned for. Adaptive execution re-plans joins from real
# sizes and splits skewed partitions; the broadcast threshold stays modest because
# most inputs grow with sales volume.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce small shuffle partitions up to the advisory size rather than keeping
    # one per core: on a large cluster the initial count is set high on purpose.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


# Bytes of shuffled data per initial shuffle partition when sizing a session from
# the input size; adaptive execution then merges partitions that come out small.
SHUFFLE_BYTES_PER_PARTITION = 200 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 200, maximum: int = 20_000) -> int:
    """Initial shuffle partitions for reports over ``input_bytes`` of extracts.

    Reports shuffle a few of the columns they read, so a partition for every ~200 MB of
    input is small enough. Every task writes a block for each partition, which is why
    there are never more than ``maximum``; larger ones spill to disk.
    """
    return min(maximum, max(minimum, -(-int(input_bytes) // SHUFFLE_BYTES_PER_PARTITION)))


def build_session(master: str | None = None, app_name: str = "salesflow",
                  conf: dict[str, str] | None = None, *, input_bytes: int | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries take precedence.

    ``input_bytes`` (the size of the extracts) sets the initial shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = {} if input_bytes is None else {"spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes))}
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made the checkpoint folder.

    On a cluster this setting must name shared storage and is only read here. A
    local session without one (as in tests) gets a fresh private folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="salesflow-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def storage_root(spark: SparkSession) -> str:
    """Base folder of the tables the jobs maintain.

    ``salesflow.storage.root`` if set, else a ``salesflow`` folder inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get("salesflow.storage.root", None)
    if configured:
        return configured.rstrip("/")
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/salesflow"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one run of job ``name``."""
    return f"{storage_root(spark)}/{name}/run-{uuid.uuid4().hex}"
