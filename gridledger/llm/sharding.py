"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Exact byte counts between candidate key boundaries are aggregated across partitions into a
histogram. If no boundary is close enough to a target split point, the bin containing it is refined
until every splitter is within tolerance. Only then are the full rows shuffled, once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.corpus import text_or_empty
from gridledger.llm.expressions import floor_div, long_array
from gridledger.primitives.joins import unique_column_name
from gridledger.storage.scratch import materialize

BALANCE_TOLERANCE = 0.001

# Larger shards are split into multiple partitions by extra splitters. One task sorts each partition.
PART_BYTES = 1 << 30

_PROBES_PER_SPLITTER, _LEAST_PROBES = 16, 4096
_INT64_MIN = -(1 << 63)


class _Bin(NamedTuple):
    """A histogram bin between two positions. A position packs the key and id into a 128-bit integer."""

    first: int
    last: int
    size: int
    rows: int


class _Splitter(NamedTuple):
    position: int
    rows_below: int


def stored_size_bytes() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = BALANCE_TOLERANCE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows are range-partitioned by an integer ``key``, then by ``doc_id``. The default key is a hash
    of the text, which randomizes the order and keeps identical texts adjacent. A shard's size
    differs from the mean by at most ``tolerance`` times the mean or the largest document's size,
    whichever is greater. Rows sharing a key are split across shards only to meet that bound.

    Null and empty texts have size 1, and null keys and ids sort first. Rows with the same key and
    id get distinct slots but cannot be split, so they count as one document for the bound. Shards
    may be empty for small inputs. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.xxhash64(text_or_empty()) if key is None else key
    key, tiebreaker = (
        F.coalesce(col.cast("bigint"), F.lit(_INT64_MIN))
        for col in (key, F.col("doc_id"))
    )
    keyed_df = materialize(
        docs.select(key, tiebreaker, stored_size_bytes()).toDF("key", "tie", "size")
    )
    total_bytes, max_doc_bytes = keyed_df.agg(F.sum("size"), F.max("size")).first()
    if total_bytes is None:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})

    parts_per_shard = ceil(total_bytes / num_shards / part_bytes)
    splitters = _find_splitters(
        keyed_df, num_shards * parts_per_shard, tolerance, max_doc_bytes
    )
    slot_offsets = long_array(
        splitter.rows_below - splitters[i - i % parts_per_shard].rows_below
        for i, splitter in enumerate(splitters)
    )
    sort_col = unique_column_name("place", docs)
    partition_col = unique_column_name("part", docs)
    with_sort_key = docs.withColumn(
        sort_col, F.struct(key.alias("key"), tiebreaker.alias("tie"))
    )
    partitioned_df = _assign_partitions(
        with_sort_key, sort_col, partition_col, splitters
    ).repartitionById(len(splitters), partition_col)
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(sort_col)) - 1
    )
    return partitioned_df.withColumns(
        {
            "shard": floor_div(F.col(partition_col), parts_per_shard).cast("int"),
            "slot": F.get(slot_offsets, partition_col) + row_index,
        }
    ).drop(sort_col, partition_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new folder as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _find_splitters(
    keyed_df: DataFrame, parts: int, tolerance: float, max_doc_bytes: int
) -> list[_Splitter]:
    """Return each partition's lower bound, omitting partitions that would start after the last row."""
    num_probes = max(_PROBES_PER_SPLITTER * parts, _LEAST_PROBES)
    bins = _refine_bins(keyed_df, [_Bin(0, (1 << 128) - 1, 0, 0)], num_probes)
    part_size = sum(b.size for b in bins) / parts
    cross_key_tolerance = tolerance * part_size / 2
    within_key_tolerance = max(cross_key_tolerance, max_doc_bytes / 2)
    while True:
        cumulative_bytes = list(accumulate((b.size for b in bins), initial=0))
        boundaries, coarse_bins = [], set()
        for target_bytes in (i * part_size for i in range(parts)):
            idx = bisect_right(cumulative_bytes, target_bytes) - 1
            error, boundary = min(
                (abs(cumulative_bytes[edge] - target_bytes), edge)
                for edge in (idx, idx + 1)
            )
            boundaries.append(boundary)
            width = _bin_width_bits(bins[idx])
            if width and error > (
                cross_key_tolerance if width > 64 else within_key_tolerance
            ):
                coarse_bins.add(bins[idx])
        if not coarse_bins:
            break
        bins = sorted(
            [
                *set(bins) - coarse_bins,
                *_refine_bins(keyed_df, list(coarse_bins), num_probes),
            ]
        )
    cumulative_rows = list(accumulate((b.rows for b in bins), initial=0))
    return [
        _Splitter(bins[idx].first, cumulative_rows[idx])
        for idx in boundaries
        if idx < len(bins)
    ]


def _refine_bins(
    keyed_df: DataFrame, coarse_bins: Sequence[_Bin], num_probes: int
) -> list[_Bin]:
    """Split bins on the next bits of their positions, into at most ``num_probes`` bins in total.

    The id bits are used only once every input bin has been narrowed to a single key.
    """
    width = max(map(_bin_width_bits, coarse_bins))
    refined_width = max(
        width - (num_probes // len(coarse_bins)).bit_length() + 1,
        64 if width > 64 else 0,
    )
    if width < 128:
        key_shift = max(width - 64, 0)
        key_prefixes = {_decode_position(b.first)[0] >> key_shift for b in coarse_bins}
        keyed_df = keyed_df.filter(F.shiftright("key", key_shift).isin(key_prefixes))
    if refined_width >= 64:
        grouped = keyed_df.groupBy(F.shiftright("key", refined_width - 64))
    else:
        grouped = keyed_df.groupBy("key", F.shiftright("tie", refined_width))
    bin_stats = grouped.agg(
        F.array(F.min("key"), F.min("tie")).alias("low"),
        F.array(F.max("key"), F.max("tie")).alias("high"),
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
    ).collect()
    bins = (
        _Bin(
            _encode_position(*row.low), _encode_position(*row.high), row.size, row.rows
        )
        for row in bin_stats
    )
    parent_prefixes = {b.first >> width for b in coarse_bins}
    return sorted(b for b in bins if b.first >> width in parent_prefixes)


def _assign_partitions(
    rows: DataFrame, place: str, partition_col: str, splitters: Sequence[_Splitter]
) -> DataFrame:
    """Assign partition ids by binary search for the last splitter at or below the sort key ``place``."""
    keys, tiebreakers = map(
        long_array,
        zip(*(_decode_position(splitter.position) for splitter in splitters)),
    )
    key = F.col(place)["key"]
    tiebreaker = F.col(place)["tie"]
    rows = rows.withColumn(partition_col, F.lit(0))
    for bit in reversed(range(len(splitters).bit_length())):
        candidate = F.col(partition_col) + (1 << bit)
        splitter_key = F.get(keys, candidate)
        splitter_tiebreaker = F.get(tiebreakers, candidate)
        meets_lower_bound = (splitter_key < key) | (
            (splitter_key == key) & (splitter_tiebreaker <= tiebreaker)
        )
        rows = rows.withColumn(
            partition_col,
            F.when(meets_lower_bound, candidate).otherwise(F.col(partition_col)),
        )
    return rows


def _bin_width_bits(one: _Bin) -> int:
    """Return the number of low-order bits in which positions within a bin can differ."""
    return (one.first ^ one.last).bit_length()


def _encode_position(key: int, tiebreaker: int) -> int:
    return (key - _INT64_MIN) << 64 | (tiebreaker - _INT64_MIN)


def _decode_position(position: int) -> tuple[int, int]:
    key, tiebreaker = divmod(position, 1 << 64)
    return key + _INT64_MIN, tiebreaker + _INT64_MIN
