"""Helpers for CPU-bound steps, such as parsing."""

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its code ships with the tasks that use it.

    Executors then do not need this package installed, provided that the functions they run use
    nothing else from it.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_task_count(df: DataFrame) -> int:
    """Return the partition count of ``df`` or the default parallelism, whichever is greater."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if ``df`` has fewer partitions than the default parallelism.

    Spark sizes partitions by compressed bytes, which is a poor estimate of parsing cost.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions, key)
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves a plain filter to the scan and duplicates every expression that it
    depends on. Exploding a one-element or null array keeps the same rows but is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )
