"""Aggregations that use map-side partial aggregation before the shuffle, regardless of group size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.vocabulary import ALL_VALUES


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, along with any additional aggregates.

    The sort is ascending with nulls first, and ``order`` should end with a unique tiebreaker.
    """
    return _select_row_per_key(F.min, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *aggregates: Column
) -> DataFrame:
    """Return the last row per key, using the same ordering as :func:`first_per_key`."""
    return _select_row_per_key(F.max, df, keys, order, aggregates)


def _select_row_per_key(
    agg_func: Callable[[str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Take the min or max of a (sort key, payload) struct per key, which is faster than ``min_by``."""
    payload_columns = [name for name in df.columns if name not in keys]
    row_struct = F.struct(F.struct(*order).alias("_order"), *payload_columns)
    aggregated = (
        df.withColumn("_row", row_struct)
        .groupBy(*keys)
        .agg(agg_func("_row").alias("_row"), *aggregates)
    )
    return aggregated.select(
        *keys, "_row.*", *aggregated.columns[len(keys) + 1 :]
    ).drop("_order")


def with_subtotals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute a cube over the keys, labelling rolled-up keys as ``(all)``.

    Each row is processed once per grouping set, so pre-aggregate the input by the keys.
    The keys must be non-null strings.
    """
    cube = df.cube(*keys).agg(*aggregates)
    return cube.fillna(ALL_VALUES, subset=list(keys))
