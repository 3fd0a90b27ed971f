"""Split a bucket's trigram blocks within its task to avoid shuffling the sub-blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

# Number of candidate pairs a task holds in memory at a time.
_PAIRS_PER_BATCH = 250_000

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def find_bucket_candidates(
    bucket: pa.Table, group_cols: list[str], min_pair_overlap_ratio: float
) -> Iterator[pa.RecordBatch]:
    """Yield text pairs that share three trigrams in a block and may meet the overlap threshold.

    A block whose pair count exceeds the total ``allowance`` of its rows is instead emitted as one
    row with null texts, so the caller can distribute it across tasks.
    """
    bucket = bucket.combine_chunks().to_batches()[0]
    block, size, remaining = (
        bucket[name].to_numpy() for name in ("block", "size", "remaining")
    )
    parities = [
        bucket[name].to_numpy().view(np.uint64) for name in ("parity", "other_parity")
    ]
    row_indices, partner_offsets, partner_counts, partner_indices = _build_triple_runs(
        bucket
    )

    def build_output_batch(
        left: np.ndarray, left_text: pa.Array, right_text: pa.Array
    ) -> pa.RecordBatch:
        batch = bucket.select([*group_cols, "block"]).take(left)
        return batch.append_column("left_text", left_text).append_column(
            "right_text", right_text
        )

    _, block_first_rows, row_to_block = np.unique(
        block, return_index=True, return_inverse=True
    )
    max_pairs = np.bincount(row_to_block, bucket["allowance"].to_numpy())
    is_skewed = (
        np.bincount(row_to_block[row_indices], partner_counts, len(block_first_rows))
        > max_pairs
    )
    yield build_output_batch(
        block_first_rows[is_skewed],
        *[pa.nulls(is_skewed.sum(), bucket["text"].type)] * 2,
    )

    partner_counts[is_skewed[row_to_block[row_indices]]] = 0
    batch_boundaries = np.arange(
        _PAIRS_PER_BATCH, partner_counts.sum(), _PAIRS_PER_BATCH
    )
    split_indices = np.searchsorted(np.cumsum(partner_counts), batch_boundaries)
    for batch_rows, starts, lengths in zip(
        *(
            np.split(array, split_indices)
            for array in (row_indices, partner_offsets, partner_counts)
        )
    ):
        left, right = (
            np.repeat(batch_rows, lengths),
            partner_indices[_concat_ranges(starts, lengths)],
        )
        for parity in parities:
            combined_size = size[left] + size[right]
            max_overlap = (
                combined_size - np.bitwise_count(parity[left] ^ parity[right])
            ) / 2
            is_candidate = max_overlap >= combined_size * min_pair_overlap_ratio
            left, right = left[is_candidate], right[is_candidate]
        min_overlap = (size[left] + size[right]) * min_pair_overlap_ratio
        is_left_larger = (size[left] > size[right]) | (
            (size[left] == size[right]) & (left > right)
        )
        is_candidate = is_left_larger & (
            np.minimum(remaining[left], remaining[right]) >= min_overlap
        )
        left, right = np.divmod(
            np.unique((left * len(bucket) + right)[is_candidate]), len(bucket)
        )
        yield build_output_batch(
            left, bucket["text"].take(left), bucket["text"].take(right)
        )


def _build_triple_runs(bucket: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Expand each row into triples: its block combined with every pair of its ``later`` trigrams.

    Returns four arrays: each triple's row index, the offset and length of the run of partners that
    share the triple, and the partner row indices that those runs point into. A partner is the
    smaller set of a pair, so it uses only the first ``fewer`` of its ``later`` trigrams.
    """
    later_trigrams = bucket["later"].flatten().to_numpy()
    lengths = pc.list_value_length(bucket["later"])
    parent_indices = np.repeat(np.arange(len(bucket)), lengths)
    end_offsets = np.cumsum(lengths)[parent_indices]
    positions = np.arange(len(later_trigrams))
    second_pos = np.repeat(positions, end_offsets - positions - 1)
    third_pos = _concat_ranges(positions + 1, end_offsets - positions - 1)
    triple_keys = (
        (bucket["block"].to_numpy()[parent_indices] + later_trigrams) * _HASH_MULTIPLIER
    )[second_pos] + later_trigrams[third_pos]
    sort_order = np.argsort(triple_keys)
    triple_keys = triple_keys[sort_order]
    third_pos = third_pos[sort_order]

    excluded_counts = lengths.to_numpy() - bucket["fewer"].to_numpy()
    row_indices = parent_indices[third_pos]
    is_partner = (positions < end_offsets - excluded_counts[parent_indices])[third_pos]
    run_ids = np.cumsum(np.r_[False, triple_keys[1:] != triple_keys[:-1]])
    partner_counts = np.bincount(run_ids[is_partner], minlength=run_ids[-1] + 1)
    return (
        row_indices,
        (np.cumsum(partner_counts) - partner_counts)[run_ids],
        partner_counts[run_ids],
        row_indices[is_partner],
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
