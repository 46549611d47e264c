"""Spark settings for streaming queries, applied without lasting changes to the caller's session."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallybrook.storage import FileSystem

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep state on disk rather than on the heap, and upload only each batch's changelog. Row count
# tracking is disabled because it costs a lookup for every write.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On ``file:`` paths the default checkpoint file manager spawns several shell processes per rename.
POSIX_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Archive files synchronously, since stopping the query would interrupt a background thread.
ARCHIVE_SETTINGS = {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}

# Spark's default file open cost of 4 MB packs only a few small files into each task. By default it
# also fetches each file's block locations and caches listings of files that are never read again.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
}

# By default Spark runs one listing task per file in a batch, up to 10,000 tasks.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 2

INPUT_BYTES_PER_STATE_PARTITION = 128 << 20
MAX_STATE_PARTITIONS_PER_CORE = 4
LOW_CARDINALITY_CORES_PER_PARTITION = 16

_SESSION_LOCK = threading.RLock()


def get_stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the stream defaults for this checkpoint, omitting any already set in the session."""
    defaults = dict(STATE_DEFAULTS)
    if FileSystem(spark, checkpoint).scheme == "file":
        defaults.update(POSIX_DEFAULTS)
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def create_small_file_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned to list and read many small files per task."""
    session = spark.newSession()
    listing_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        **spark.conf.getAll,
        **SMALL_FILE_SETTINGS,
        LISTING_TASKS_SETTING: str(listing_tasks),
    }
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``. Its files are still read with the original session's settings."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def estimate_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate the number of state partitions for a stream with a known input size.

    Stateful streams run without adaptive query execution, and every partition adds overhead to
    every batch. The count therefore starts at one per core and grows with the input only up to a
    few per core, or the configured shuffle partition count if that is higher.
    """
    cores = spark.sparkContext.defaultParallelism
    target_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_STATE_PARTITION)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        cores,
        min(
            target_partitions,
            max(shuffle_partitions, MAX_STATE_PARTITIONS_PER_CORE * cores),
        ),
    )


def get_low_cardinality_partitions(spark: SparkSession) -> int:
    """Return a partition count for a low-cardinality aggregation that shuffles very little data."""
    return max(
        2, spark.sparkContext.defaultParallelism // LOW_CARDINALITY_CORES_PER_PARTITION
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` temporarily. A stream started in the block keeps its own copy of them."""
    with _SESSION_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
