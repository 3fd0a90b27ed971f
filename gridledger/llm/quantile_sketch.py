"""Mergeable quantile sketches, stored as DataFrames of bucket counts.

Values are counted in logarithmic buckets, so every quantile estimate has a relative error of at
most ``RELATIVE_ERROR`` (Masson et al., "DDSketch", 2019). Sketches are merged by summing their
counts, which is lossless and order-independent.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of non-negative values per key. Nulls are skipped; 0 maps to a null bucket."""
    bucket = F.when(value > 0, F.ceil(F.ln(value) / math.log(_BUCKET_GROWTH_FACTOR)))
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``, for example across batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per key, with its value ``count`` and a column for each named quantile."""

    def estimate_quantile(probability: float) -> Column:
        def accumulate_counts(acc: Column, entry: Column) -> Column:
            quantile_reached = (acc["count"] > 0) & (
                acc["count"] / F.col("count") >= probability
            )
            next_acc = entry.withField("count", acc["count"] + entry["count"])
            return F.when(quantile_reached, acc).otherwise(next_acc)

        initial = F.struct(F.lit(None), F.lit(0)).cast(
            "struct<bucket: bigint, count: bigint>"
        )
        bucket = F.aggregate("buckets", initial, accumulate_counts)["bucket"]
        return F.coalesce(
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket)
            / (_BUCKET_GROWTH_FACTOR + 1),
            F.lit(0.0),
        )

    histograms = (
        merge_sketches(sketches, keys)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets"),
            F.sum("count").alias("count"),
        )
    )
    estimates = [
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return histograms.select(*keys, "count", *estimates)
