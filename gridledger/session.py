"""SparkSession helpers and recommended configuration.

The library runs in any session with adaptive query execution (AQE) enabled, which is Spark's
default. The electricity jobs never modify the configuration of a session passed to them.
"""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so a skewed partition's byte size understates its cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every name and response ID seen, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single job or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("gridledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def for_streaming(spark: SparkSession) -> SparkSession:
    """Return the session, or in local mode a copy with shuffle partitions capped at one per core.

    Spark cannot coalesce state store partitions, and each one adds a commit per micro-batch.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if not is_local(spark) or int(spark.conf.get(partitions_key)) <= cores:
        return spark
    streaming_session = spark.newSession()
    for key, value in {**spark.conf.getAll, partitions_key: cores}.items():
        if streaming_session.conf.isModifiable(key):
            streaming_session.conf.set(key, value)
    return streaming_session
