"""Salted lookup joins for skewed join keys.

Adaptive query execution (AQE) splits a partition only when it is very large in bytes. Rows that
share a key compress well, so their task can run several times longer than the others without
reaching the skew threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.primitives.joins import lookup_join, unique_column_name

# Hot keys are split into salt buckets, sized so that this many add up to an average task's rows.
SALTS_PER_TASK = 32

_KEY_COUNT_COLUMN = "_rows_of_key"


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id_cols: Sequence[str],
    how: str = "left",
    *,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti :func:`lookup_join`, spreading each hot key across tasks.

    Rows with a hot key are salted by a hash of ``row_id_cols``, and only the lookup rows for hot
    keys are replicated. Key counts are computed from ``df`` unless ``census`` supplies the output
    of :func:`count_rows_per_key` for a subset of the join keys. The counts affect only load
    balancing, never the result. Salting is skipped when ``lookup_df`` is small enough to
    broadcast, since ``df`` is then not shuffled.
    """
    if _fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, how)

    census = count_rows_per_key(df.select(*keys)) if census is None else census
    counted_keys = census.drop(_KEY_COUNT_COLUMN).columns
    salt_col = unique_column_name("salt", df, lookup_df)
    num_salts_col = unique_column_name("salts", df, lookup_df)
    hot_keys_df = F.broadcast(find_hot_keys(census, num_salts_col))
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    salted_df = lookup_join(df, hot_keys_df, counted_keys).withColumn(
        salt_col, F.pmod(F.xxhash64(*row_id_cols), num_salts)
    )
    replicated_df = lookup_join(lookup_df, hot_keys_df, counted_keys).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(
        salted_df.drop(num_salts_col),
        replicated_df.drop(num_salts_col),
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def count_rows_per_key(keys_df: DataFrame) -> DataFrame:
    """Return the row count for each distinct combination of the key columns."""
    return keys_df.groupBy(*keys_df.columns).agg(F.count("*").alias(_KEY_COUNT_COLUMN))


def find_hot_keys(
    census: DataFrame, num_salts_col: str, min_share: float = 0.0
) -> DataFrame:
    """Return the keys whose row count exceeds one salt bucket, with the number of salts each needs.

    There cannot be more hot keys than salt buckets, which bounds the broadcast size. ``min_share``
    keeps only keys with roughly that fraction of all rows or more, giving a bound that is
    independent of cluster size.
    """
    total_salts = SALTS_PER_TASK * int(
        census.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = census.withColumnRenamed(_KEY_COUNT_COLUMN, num_salts_col)
    required_salts = F.ceil(
        F.col(num_salts_col)
        * total_salts
        / counts_df.agg(F.sum(num_salts_col)).scalar()
    )
    return counts_df.withColumn(num_salts_col, required_salts).filter(
        F.col(num_salts_col) > max(total_salts * min_share, 1)
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
