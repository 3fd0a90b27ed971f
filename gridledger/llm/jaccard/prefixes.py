"""Prefix filtering: any two similar sets share at least one of their rarest shingles.

Shingle frequencies are counted across the corpus. Shingles are partitioned by hash range and
shuffled as packed arrays of 32-bit keys. Only those found in multiple sets are returned, as tokens
that sort from rare to common. Most sets have too many unique shingles to match any other and are
pruned here. Colliding keys share a token, which costs a comparison but never loses a match.

Very common shingles would skew their range. They are identified up front, sort last without being
counted, and are salted by set id.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.expressions import ceil_div
from gridledger.llm.jaccard.shingles import build_shingle_sets
from gridledger.llm.texts import iter_batch_slices
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

# Number of shingles counted in memory at once, and the minimum number of hash ranges.
SHINGLES_PER_RANGE = 2_000_000
MIN_RANGES = 256

# A shingle is very common if it was sampled from at least this many sets, and from at least one
# set in a million. This caps the broadcast at a million shingles.
COMMON_PICKS = 16
_COMMON_SHINGLE_FRACTION = 1e-6

# A token packs a log-scale frequency level into the bits above the shingle's range and key.
_LEVEL_SHIFT = 56
_COMMON_LEVEL = 127


def compute_shared_prefixes(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the sets that could match another set, with their shared prefix tokens.

    ``texts`` has one ``text`` per ``set_id``; ``sets`` has its ``size``, ``copies`` and ``pick``.
    The tokens in ``prefix`` are sorted and start at position ``first`` of their set. Similar
    sets tend to have the same ``family``, a MinHash of their shared tokens.
    """
    num_sets, num_shingles = sets.agg(F.count("*"), F.sum("size")).first()
    num_ranges = max(ceil((num_shingles or 0) / SHINGLES_PER_RANGE), MIN_RANGES)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(sets, num_sets)
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                yield _partition_shingles(
                    batch[row_slice], width, num_ranges, *common_broadcast.value
                )

    partitioned = texts.mapInArrow(
        partition_batches, "range int, keys array<int>, holders array<bigint>"
    )
    shared_tokens = partitioned.groupBy("range").applyInArrow(
        _assign_shared_tokens, "set_id bigint, token bigint"
    )
    tokens_by_set = shared_tokens.groupBy("set_id").agg(
        F.collect_list("token").alias("tokens"),
        F.min(F.xxhash64("token")).alias("family"),
    )
    size, tokens = F.col("size"), F.col("tokens")
    prefix_length = (
        F.size(tokens) - ceil_div(size * threshold.numerator, threshold.denominator) + 1
    )
    return (
        tokens_by_set.join(sets, "set_id")
        .filter(prefix_length > 0)
        .select(
            "set_id",
            "size",
            "copies",
            "family",
            (size - F.size(tokens)).alias("first"),
            F.slice(F.sort_array(tokens), 1, prefix_length.cast("int")).alias("prefix"),
        )
    )


def _find_common_shingles(
    sets: DataFrame, num_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the very common shingles in sorted order, and their ranks by sample count."""
    sample_counts = sets.groupBy("pick").count()
    sample_counts = sample_counts.filter(
        F.col("count") >= max(COMMON_PICKS, num_sets * _COMMON_SHINGLE_FRACTION)
    ).toArrow()
    sample_counts = sample_counts.sort_by("pick")
    ranks = np.argsort(np.argsort(sample_counts["count"].to_numpy(), kind="stable"))
    return sample_counts["pick"].to_numpy(), ranks


def _partition_shingles(
    batch: pa.RecordBatch,
    width: int,
    num_ranges: int,
    common_shingles: np.ndarray,
    ranks: np.ndarray,
) -> pa.RecordBatch:
    """Pack a batch's shingles into one row per hash range. Very common ones get negative ranges."""
    sets = build_shingle_sets(batch["text"], width)
    shingles = np.concatenate(sets)
    set_ids = np.repeat(
        batch["set_id"].to_numpy(), [len(shingle_set) for shingle_set in sets]
    )
    range_ids = ((shingles >> 32) % num_ranges).astype(np.int32)
    keys = shingles.astype(np.int32)
    if len(common_shingles):
        positions = np.searchsorted(common_shingles, shingles)
        common_indices = np.flatnonzero(
            common_shingles.take(positions, mode="clip") == shingles
        )
        range_ids[common_indices] = (
            -1
            - (set_ids[common_indices] * (shingles[common_indices] | 1) >> 32)
            % num_ranges
        )
        keys[common_indices] = ranks[positions[common_indices]]

    order = np.sort(
        range_ids.astype(np.int64) << 32 | np.arange(len(range_ids))
    ).astype(np.uint32)
    range_ids = range_ids[order]
    starts = np.flatnonzero(np.diff(range_ids, prepend=num_ranges))
    offsets = np.append(starts, len(range_ids)).astype(np.int32)
    packed = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in (keys, set_ids)
    ]
    return pa.record_batch([range_ids[starts], *packed], ["range", "keys", "holders"])


def _assign_shared_tokens(dealt: pa.Table) -> pa.Table:
    """Count the keys in one hash range and emit a token for each occurrence of a shared key."""
    range_id = dealt["range"][0].as_py()
    keys, set_ids = (
        dealt[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "holders")
    )
    keys = keys.view(np.uint32).astype(np.int64)
    if range_id < 0:
        return pa.table(
            {"set_id": set_ids, "token": _COMMON_LEVEL << _LEVEL_SHIFT | keys}
        )

    sorted_entries = np.sort(keys << 31 | np.arange(len(keys)))
    run_lengths = np.diff(
        np.flatnonzero(np.diff(sorted_entries >> 31, prepend=-1, append=-1))
    )
    counts = np.repeat(run_lengths, run_lengths)
    shared_indices = sorted_entries[counts > 1] % (1 << 31)
    levels = (4 * np.log2(counts[counts > 1])).astype(np.int64)
    tokens = levels << _LEVEL_SHIFT | (range_id << 32 | keys[shared_indices]) % (
        1 << _LEVEL_SHIFT
    )
    return pa.table({"set_id": set_ids[shared_indices], "token": tokens})
