"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table in a way that lets adaptive query execution (AQE) split hot keys.

    Lookup tables are usually aggregated by the join key. A plain join then reuses the aggregate's
    partitioning, and AQE, which can only split a skewed join that reads both sides directly from
    a shuffle, leaves the hot key in a single task. A null-safe comparison partitions by different
    expressions, so the lookup side gets its own shuffle and the skew join optimization applies.
    No join hint is set: Spark broadcasts the lookup table only if it is small enough.

    Null keys match each other. The column order of ``df`` is preserved.
    """
    aliases = {key: unique_column_name(f"entry_{key}", df) for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
