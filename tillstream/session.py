"""Spark session configuration that the jobs rely on."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Split a full micro-batch into several tasks per core. With about one each, most cores would idle on stragglers.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Write the few outputs of a routed batch concurrently instead of sorting the batch first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Duplicate JSON keys are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Late records are never dropped, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

GROUP_SPLIT_THRESHOLD_KEY = "spark.tillstream.splitGroupsAbove"
MAX_BATCH_BYTES_KEY = "spark.tillstream.maxBatchBytes"
BUCKET_BYTES_KEY = "spark.tillstream.bucketBytes"
MERGE_BYTES_KEY = "spark.tillstream.mergeBytes"

# Thread-local property that Spark sets to the id of the streaming query whose micro-batch is being written.
QUERY_ID_KEY = "sql.streaming.queryId"

_BATCH_BYTES_PER_CORE = 128 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`DEFAULT_CONF` without overriding settings already set on the session."""
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_group_split_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(GROUP_SPLIT_THRESHOLD_KEY, "50000"))


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the bucket size in bytes for large state and lookup tables."""
    return int(spark.conf.get(BUCKET_BYTES_KEY, str(128 << 20)))


def get_merge_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the task count for merging ``size_bytes`` of files: enough to bound each task's input and use every core."""
    bytes_per_task = int(spark.conf.get(MERGE_BYTES_KEY, str(32 << 20)))
    return max(-(-size_bytes // bytes_per_task), spark.sparkContext.defaultParallelism)


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's auto-broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size_bytes <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_batch_limit_options(
    spark: SparkSession, max_files: int | None = None
) -> dict[str, object]:
    """Return the file stream option that limits micro-batch size: by bytes, unless ``max_files`` is given."""
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    default_max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {
        "maxBytesPerTrigger": spark.conf.get(
            MAX_BATCH_BYTES_KEY, str(default_max_bytes)
        )
    }
