"""Global row numbering and running totals without a single-partition window.

Rows are sorted into range partitions, identified by ``_slice``. Each partition is numbered or summed
independently, then offset by the total of the preceding partitions. The sorted rows are materialized
first, because Spark samples the range boundaries and would pick different ones on recomputation.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.primitives.joins import lookup_join
from gridledger.storage.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Positions that differ only in their lowest bits form a block of at most 2 ** 11 rows.
_BLOCK_BITS = 11

# Number of 64-bit words in a block's position bitmap.
_WORDS_PER_BLOCK = 1 << (_BLOCK_BITS - 6)

# Maximum number of block bitmaps to broadcast, at about 500 bytes each.
_MAX_BITMAPS = 100_000

# Below this row count a shuffle is cheap, and it also improves downstream parallelism.
_MIN_ROWS_FOR_BITMAPS = 250_000


def ascending(names: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def _sort_into_partitions(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort and materialize rows with a partition id (``_slice``) and increasing row id (``_place``)."""
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(id_columns))


def _compute_partition_offset(sorted_df: DataFrame, amount: Column) -> Column:
    """Sum an integer amount over all preceding partitions, collecting one total per partition."""
    totals = dict(sorted_df.groupBy("_slice").agg(F.sum(amount)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    # Serialize the offsets as one string so they reach the JVM in a single call.
    offsets = ",".join(map(str, accumulate(ordered_totals, initial=0)))
    return F.get(F.split(F.lit(offsets), ",").cast("array<bigint>"), "_slice")


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered ascending with nulls last."""
    sorted_df = _sort_into_partitions(df, ascending(order))
    row_index = _compute_partition_offset(sorted_df, F.lit(1)) + F.col(
        "_place"
    ).bitwiseAND(_ROW_INDEX_MASK)
    return sorted_df.select((row_index + first).alias(name), *df.columns)


def continue_numbering(
    df: DataFrame,
    existing_ids: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str,
    first: int,
) -> DataFrame:
    """Reuse ``existing_ids`` for matching keys, and number new rows in order starting at ``first``."""
    joined = materialize(lookup_join(df, existing_ids.select(*key, name), key))
    new_rows = number_rows(joined.filter(F.isnull(name)).drop(name), order, name, first)
    return new_rows.unionByName(joined.dropna(subset=name))


def get_next_id(df: DataFrame, name: str) -> int:
    """Return the column's maximum plus one, or 1 if it has no values."""
    return (df.agg(F.max(name)).first()[0] or 0) + 1


def number_in_blocks(
    df: DataFrame, block: Sequence[str], position: str, name: str
) -> DataFrame:
    """Number rows consecutively from 1, ordered by block and then by position within the block.

    Only the block sizes are globally sorted and materialized, and the rows are shuffled once, which
    suits large, wide tables better than :func:`number_rows`. Each block must fit in one task, and
    the block and position columns must be non-null. The shuffle is pruned if the number is unused.
    """
    return _number_by_sorting(df, _block_starts(df, block), block, position, name)


def _block_starts(df: DataFrame, block: Sequence[str]) -> DataFrame:
    """Return each block's row ``count`` and the number of rows in preceding blocks (``_before``)."""
    block_sizes = _sort_into_partitions(df.groupBy(*block).count(), block)
    block_size = F.col("count")
    local_offset = (
        F.sum(block_size).over(Window.partitionBy("_slice").orderBy("_place"))
        - block_size
    )
    global_offset = _compute_partition_offset(block_sizes, block_size) + local_offset
    return block_sizes.select(*block, block_size, global_offset.alias("_before"))


def _join_block_metadata(
    df: DataFrame, block_metadata: DataFrame, block: Sequence[str]
) -> DataFrame:
    # Spark prunes an unused join only if it is a left join to keys that it knows to be unique.
    return df.join(
        block_metadata.drop("count").dropDuplicates(list(block)), list(block), "left"
    )


def _number_by_sorting(
    df: DataFrame,
    block_offsets: DataFrame,
    block: Sequence[str],
    position: str,
    name: str,
) -> DataFrame:
    block_row_number = F.row_number().over(Window.partitionBy(*block).orderBy(position))
    numbered = _join_block_metadata(
        df.withColumn(name, block_row_number), block_offsets, block
    )
    return numbered.select((F.col("_before") + F.col(name)).alias(name), *df.columns)


def number_by_position(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number rows consecutively from 1, by a unique sort key whose last column is an integer.

    The integer's high bits group rows into blocks of bounded size. If the blocks' position bitmaps
    are small relative to the data, they are broadcast and rows are ranked by popcount without being
    shuffled. Sparse or duplicate positions fall back to the approach of :func:`number_in_blocks`.
    """
    *leading_columns, position = order
    block = [*leading_columns, "_block"]
    with_blocks = df.withColumn("_block", F.shiftright(position, _BLOCK_BITS))
    block_offsets = _block_starts(with_blocks, block)
    num_blocks, num_rows = block_offsets.agg(F.count("*"), F.sum("count")).first()
    if 0 < num_blocks <= _MAX_BITMAPS and num_rows >= max(
        _MIN_ROWS_FOR_BITMAPS, 2 * _WORDS_PER_BLOCK * num_blocks
    ):
        bitmaps = materialize(
            _build_block_bitmaps(with_blocks, block, position).join(
                block_offsets, block
            )
        )
        if bitmaps.filter(
            F.get("_bits_before", _WORDS_PER_BLOCK) != F.col("count")
        ).isEmpty():
            word_index, bit_index = _word_and_bit(position)
            prefix_bits = F.call_function(
                "shiftleft", F.get("_words", word_index), 63 - bit_index
            )
            row_number = (
                F.col("_before")
                + F.get("_bits_before", word_index)
                + F.bit_count(prefix_bits)
            )
            with_bitmaps = _join_block_metadata(
                with_blocks, F.broadcast(bitmaps), block
            )
            return with_bitmaps.select(row_number.alias(name), *df.columns)
    return _number_by_sorting(with_blocks, block_offsets, block, position, name).drop(
        "_block"
    )


def _word_and_bit(position: str) -> tuple[Column, Column]:
    word_index = F.shiftright(position, 6).bitwiseAND(_WORDS_PER_BLOCK - 1)
    return word_index.cast("int"), F.col(position).bitwiseAND(63).cast("int")


def _build_block_bitmaps(
    df: DataFrame, block: Sequence[str], position: str
) -> DataFrame:
    """Build each block's position bitmap (``_words``) and prefix popcounts (``_bits_before``).

    ``_bits_before`` holds the number of set bits before each word, followed by the block's total.
    """
    word_index, bit_index = _word_and_bit(position)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    words = df.groupBy(*block, word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_map = F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
        "_used"
    )
    dense_words_sql = f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), n -> nvl(try_element_at(_used, n), 0L))"
    prefix_popcount_sql = (
        "aggregate(slice(_words, 1, n), 0, (bits, word) -> bits + bit_count(word))"
    )
    bits_before_sql = (
        f"transform(sequence(0, {_WORDS_PER_BLOCK}), n -> {prefix_popcount_sql})"
    )
    bitmaps = (
        words.groupBy(*block)
        .agg(word_map)
        .select(*block, F.expr(dense_words_sql).alias("_words"))
    )
    return bitmaps.withColumn("_bits_before", F.expr(bits_before_sql))


def add_running_totals(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add running totals that include the current row and reset for each ``within`` group.

    A large group spans several partitions, so it never has to fit in one task. The sort key must be
    unique within a group, and the group columns and amounts must be non-null.
    """
    partition_keys = [*within, "_slice"]
    sorted_df = _sort_into_partitions(df.withColumns(dict(amounts)), [*within, *order])

    offset_window = Window.partitionBy(*within).orderBy("_slice")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *partition_keys,
            *[
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in amounts
            ],
        )
    )

    running_window = Window.partitionBy(*partition_keys).orderBy("_place")
    running_totals = [
        (
            F.sum(name).over(running_window) + F.coalesce(f"_carried_{name}", F.lit(0))
        ).alias(name)
        for name in amounts
    ]
    return sorted_df.join(offsets, partition_keys).select(*df.columns, *running_totals)


def top_rows(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, ranked in ``list_position``.

    Each partition emits only its local top rows, so the window processes at most ``limit`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("list_position"), "*")
