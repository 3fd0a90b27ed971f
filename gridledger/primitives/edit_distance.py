"""Exact similarity join on edit distance.

If a string is split into ``max_edits + 1`` segments, at least one is unchanged by the allowed edits
(Li et al., "Pass-Join", 2011). Segments therefore make cheap blocking keys. Oversized blocks, such
as those caused by a common suffix, are subdivided by the segments of each string's remainder.
Blocks that are still oversized fall back to deletion neighbourhoods (the variants produced by
deleting characters), which only overlap for near-identical strings.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.primitives.blocking import candidate_pairs
from gridledger.storage.scratch import materialize

# (This string's length minus the other's, segment index in the other string, segment shift).
Placement = tuple[int, int, int]

_VARIANTS_PER_TASK = 1_000_000


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    left_column: str,
    right_column: str,
    max_edits: int,
) -> DataFrame:
    """Find all pairs of strings in the same group with an edit distance of at most ``max_edits``.

    Each side should be deduplicated by group and string. The result contains the group columns,
    both strings and their Levenshtein ``edit_distance``.
    """
    probe_placements = _list_segment_placements(max_edits)
    index_placements = [(0, segment, 0) for segment in range(max_edits + 1)]

    def build_initial_blocks(
        side: DataFrame, text_column: str, is_left: bool
    ) -> DataFrame:
        initial_columns = {
            "rest": F.col("text"),
            "block": F.lit(0),
            "moves": F.lit(is_left),
        }
        return split_blocks(
            side.select(*group, F.col(text_column).alias("text")).withColumns(
                initial_columns
            )
        )

    def split_blocks(df: DataFrame) -> DataFrame:
        placements = F.when(
            F.col("moves"), _placements_to_array(probe_placements)
        ).otherwise(_placements_to_array(index_placements))
        return _block_by_segments(df, placements, max_edits)

    pairs = candidate_pairs(
        build_initial_blocks(left, left_column, is_left=True),
        build_initial_blocks(right, right_column, is_left=False),
        [*group, "block"],
        split_blocks,
        lambda hot_block_rows: _block_by_deletions(
            hot_block_rows.select(*group, "text").distinct(), max_edits
        ),
    )
    scored_pairs = pairs.select(
        *group,
        F.col("left_text").alias(left_column),
        F.col("right_text").alias(right_column),
        F.levenshtein("left_text", "right_text", max_edits).alias("edit_distance"),
    )
    return scored_pairs.filter(F.col("edit_distance") >= 0).distinct()


def _list_segment_placements(max_edits: int) -> list[Placement]:
    """List the placements at which a string can contain an unchanged segment of a matching string.

    At least one unchanged segment has no more edits before it than segments before it, and
    likewise after it. This bounds its shift relative to either end of the string.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def _placements_to_array(placements: Sequence[Placement]) -> Column:
    return F.expr(
        f"array({', '.join(f'struct{placement}' for placement in placements)})"
    )


def _block_by_segments(df: DataFrame, placements: Column, max_edits: int) -> DataFrame:
    """Subdivide each ``block`` by the segments of ``rest``, removing the segment used from ``rest``.

    Removing the same unchanged segment from two strings does not increase their edit distance.
    """
    with_placements = df.select(
        "*", F.inline(placements).alias("extra", "segment", "shift")
    )
    length = F.length("rest") - F.col("extra")
    segment = F.col("segment")

    def get_boundary(segment_index: Column) -> Column:
        return (length * segment_index / (max_edits + 1)).cast("int")

    start = get_boundary(segment) + F.col("shift")
    width = get_boundary(segment + 1) - get_boundary(segment)
    sub_blocks = with_placements.filter((length >= 0) & (start >= 0)).withColumns(
        {
            "block": F.xxhash64(
                "block", length, segment, F.substr("rest", start + 1, width)
            ),
            "rest": F.overlay("rest", F.lit(""), start + 1, width),
            "cost": _estimate_variant_count(max_edits),
        }
    )
    return sub_blocks.drop("extra", "segment", "shift")


def _estimate_variant_count(max_edits: int) -> Column:
    return (F.length("text") + 1) ** max_edits / math.factorial(max_edits)


def _block_by_deletions(df: DataFrame, max_edits: int) -> DataFrame:
    """Block strings by every variant produced by deleting up to ``max_edits`` characters.

    A few strings explode into many rows, so the input is repartitioned by estimated variant count.
    The rare duplicates are kept, since deduplicating would make each task buffer its rows.
    """
    df = materialize(df)
    num_tasks = int(
        (df.agg(F.sum(_estimate_variant_count(max_edits))).first()[0] or 0)
        / _VARIANTS_PER_TASK
    )
    remainder = F.col("rest")
    delete_pos = F.col("cut")
    min_pos = F.col("earliest")
    one = F.lit(1)
    variants = df.repartition(num_tasks + 1, "text").withColumns(
        {"rest": F.col("text"), "cut": one}
    )
    for _ in range(max_edits):
        # Deletions proceed left to right, and a position just past the end is a no-op. Deletions
        # within a run of identical characters are equivalent, so only the first is kept.
        variants = (
            variants.withColumn("earliest", delete_pos)
            .withColumn("cut", F.explode(F.sequence(min_pos, F.length(remainder) + 1)))
            .filter(
                (delete_pos == min_pos)
                | (
                    F.substr(remainder, delete_pos, one)
                    != F.substr(remainder, delete_pos - 1, one)
                )
            )
            .withColumn("rest", F.overlay(remainder, F.lit(""), delete_pos, 1))
        )
    return variants.select(*df.columns, F.xxhash64(remainder).alias("block"))
