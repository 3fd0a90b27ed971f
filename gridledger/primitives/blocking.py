"""Blocking for similarity joins: generate candidate pairs without cross-joining oversized blocks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.storage.scratch import materialize

# A block's cross product is split into tiles of roughly this many rows from each side.
_TILE_SIDE = 512


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    refine: Callable[[DataFrame], DataFrame],
    *further: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pair rows that share the blocking key ``block``. The result may contain duplicate pairs.

    Non-key columns are prefixed with ``left_`` and ``right_``. ``refine`` assigns one side's rows to
    sub-blocks, and each row's ``cost`` estimates that work as an equivalent number of pairs. A block
    is joined directly only if that is cheaper than refining it, so its pair count stays proportional
    to its row count. Each ``further`` refinement is applied to the sub-blocks in the same way, using
    the ``cost`` set by the previous one. Blocks that remain large after the last refinement contain
    truly similar rows, and are salted to distribute their pairs across tasks.
    """
    block_sizes = _block_sizes(left, right, block, "cost")
    hot_blocks = block_sizes.filter(
        F.col("left_rows") * F.col("right_rows") > F.col("cost")
    )
    hot_blocks = materialize(hot_blocks.select(*block))
    sides = left.drop("cost"), right.drop("cost")
    if hot_blocks.isEmpty():
        return _sort_merge_join(*sides, block)

    unskewed_sides = [lookup_join(side, hot_blocks, block, "anti") for side in sides]
    refined_sides = [
        materialize(refine(lookup_join(side, hot_blocks, block, "semi")))
        for side in sides
    ]
    refined_pairs = (
        candidate_pairs(*refined_sides, block, *further)
        if further
        else _salted_block_join(*refined_sides, block)
    )
    return union_by_name([_sort_merge_join(*unskewed_sides, block), refined_pairs])


def _block_sizes(
    left: DataFrame, right: DataFrame, block: Sequence[str], *sum_columns: str
) -> DataFrame:
    one = F.lit(1.0)
    combined = union_by_name(
        [left.withColumn("left_rows", one), right.withColumn("right_rows", one)]
    )
    aggregates = [
        F.sum(name).alias(name) for name in ("left_rows", "right_rows", *sum_columns)
    ]
    return combined.groupBy(*block).agg(*aggregates)


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Force a sort-merge join, which can spill to disk.

    The planner estimates each side's size from before its rows were exploded into blocks, and
    would otherwise broadcast a side that is far too large.
    """

    def prefix_columns(side: DataFrame, prefix: str) -> DataFrame:
        return side.toDF(
            *[name if name in keys else prefix + name for name in side.columns]
        )

    return lookup_join(
        prefix_columns(left, "left_"),
        prefix_columns(right, "right_").hint("merge"),
        keys,
        "inner",
    )


def _salted_block_join(
    left: DataFrame, right: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Join on the blocking key, salting large blocks on both sides.

    Adaptive query execution detects skew by input size, so it would miss a block with a small
    input and a huge join output.
    """
    tile_counts = _block_sizes(left, right, block).select(
        *block,
        F.ceil(F.col("left_rows") / _TILE_SIDE).alias("tile_x"),
        F.ceil(F.col("right_rows") / _TILE_SIDE).alias("tile_y"),
    )
    tile_counts = materialize(tile_counts.filter(F.col("tile_x") * F.col("tile_y") > 1))

    def assign_tiles(
        side: DataFrame, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        return (
            lookup_join(side, tile_counts, block)
            .fillna(1, [salt_axis, replication_axis])
            .select(
                *side.columns,
                F.pmod(F.xxhash64(*side.columns), salt_axis).alias(salt_axis),
                F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)).alias(
                    replication_axis
                ),
            )
        )

    left = assign_tiles(left, "tile_x", "tile_y")
    right = assign_tiles(right, "tile_y", "tile_x")
    return _sort_merge_join(left, right, [*block, "tile_x", "tile_y"]).drop(
        "tile_x", "tile_y"
    )
