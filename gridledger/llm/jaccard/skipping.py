"""Set similarity join within one tile, using index-level and answer-level skipping.

Both are from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). At the
index level, an entry that fails the position filter rules out all later entries in its block. At
the answer level, a set reuses the overlap counts of a similar earlier set and adjusts them for the
few shingles in which the two differ.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gridledger.llm.jaccard.shingles import build_shingle_sets
from gridledger.llm.texts import concat_ranges
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)


def min_required_overlap(
    size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap that sets of these sizes need to meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return -(-(size + other_size) * numerator // (numerator + denominator))


class BlockIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position."""

    def __init__(
        self,
        prefixes: Sequence[np.ndarray],
        prefix_starts: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        lengths = np.array([len(prefix) for prefix in prefixes])
        set_indices = np.repeat(np.arange(len(prefixes)), lengths)
        postings = np.stack(
            [
                set_indices,
                concat_ranges(prefix_starts, lengths),
                sizes[set_indices],
                np.concatenate(prefixes),
            ]
        )
        self._owners, positions, sizes, tokens = postings[:, np.lexsort(postings)]
        is_block_start = np.concatenate(
            ([True], (tokens[1:] != tokens[:-1]) | (sizes[1:] != sizes[:-1]))
        )
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_tokens = tokens[is_block_start]
        self._block_sizes = sizes[is_block_start]
        self._block_and_position = ((np.cumsum(is_block_start) - 1) << 32) + positions
        self._threshold = threshold

    def candidates(self, prefix: np.ndarray, first: int, size: int) -> np.ndarray:
        """Return indices of sets of at most ``size`` that pass the prefix and position filters."""
        first_blocks = np.searchsorted(self._block_tokens, prefix)
        block_counts = (
            np.searchsorted(self._block_tokens, prefix, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, block_counts)
        remaining = np.repeat(size - first - np.arange(len(prefix)), block_counts)
        sizes = self._block_sizes[blocks]
        min_overlap = min_required_overlap(size, sizes, self._threshold)
        can_match = (sizes <= size) & (remaining >= min_overlap)

        blocks = blocks[can_match]
        last_position = (sizes - min_overlap)[can_match]
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._block_and_position, (blocks << 32) + last_position, "right"
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, ends - starts)])
        )


class OverlapCounter:
    """Counts overlaps of probe sets with indexed sets, reusing a recent similar probe's counts."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        set_indices = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in sets]
        )
        self._memberships = (set_indices << 32) + codes
        self._pivot = sets[0][:0]
        self._pivot_overlaps = np.zeros(len(sets), np.int64)

    def of(self, probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the exact overlap of ``probe`` with the indexed sets at ``candidates``."""
        added = probe[~_isin_sorted(self._pivot, probe)]
        removed = self._pivot[~_isin_sorted(probe, self._pivot)]
        if len(added) + len(removed) > len(probe) / 2:
            self._pivot, added, removed = probe, probe[:0], probe[:0]
            self._pivot_overlaps.fill(-1)
        uncached = candidates[self._pivot_overlaps[candidates] < 0]
        self._pivot_overlaps[uncached] = self._count(self._pivot, uncached)
        delta = self._count(added, candidates) - self._count(removed, candidates)
        return self._pivot_overlaps[candidates] + delta

    def _count(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        codes = np.searchsorted(
            self._shingles, shingles[_isin_sorted(self._shingles, shingles)]
        )
        return _isin_sorted(self._memberships, (candidates[:, None] << 32) + codes).sum(
            axis=1
        )


def join_tile(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Compare each set flagged ``probes`` with the ``indexed`` sets that precede it by size and id.

    Pairs are not emitted. Returns one row per matched set, with the number of documents it links
    to in this tile and the lowest set id in its connected component within the tile.
    """
    tile = tile.sort_by(
        [("size", "ascending"), ("set_id", "ascending")]
    ).combine_chunks()
    set_ids, sizes, copies, prefix_starts, families = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "copies", "first", "family")
    )
    indexed_rows, probe_rows = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("indexed", "probes")
    )
    prefixes = tile["prefix"].to_numpy()
    sets = build_shingle_sets(tile["text"].combine_chunks(), width)
    index = BlockIndex(
        prefixes[indexed_rows],
        prefix_starts[indexed_rows],
        sizes[indexed_rows],
        threshold,
    )
    overlaps = OverlapCounter([sets[row] for row in indexed_rows])

    link_counts = np.zeros(len(tile), np.int64)
    roots = set_ids.copy()
    for row in probe_rows[np.argsort(families[probe_rows], kind="stable")]:
        candidates = index.candidates(prefixes[row], prefix_starts[row], sizes[row])
        candidates = candidates[indexed_rows[candidates] < row]
        if not len(candidates):
            continue
        min_overlap = min_required_overlap(
            sizes[row], sizes[indexed_rows[candidates]], threshold
        )
        matches = indexed_rows[
            candidates[overlaps.of(sets[row], candidates) >= min_overlap]
        ]
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        roots_to_merge = np.append(roots[matches], roots[row])
        roots[np.isin(roots, roots_to_merge[roots_to_merge > roots_to_merge.min()])] = (
            roots_to_merge.min()
        )
    has_links = link_counts > 0
    return pa.table(
        {
            "set_id": set_ids[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links],
        }
    )


def _isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` present in ``sorted_array``."""
    if not len(sorted_array):
        return np.zeros(values.shape, bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )
