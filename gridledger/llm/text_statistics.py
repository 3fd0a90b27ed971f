"""Exact full-text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gridledger.llm.texts import filter_parts, map_text_batches, split_words
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_WINDOW_WORDS = 3


def text_statistics() -> Column:
    """Return a struct of counts per text (all 0 for null). Words are split on ASCII whitespace.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts the
    characters ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a word trigram
    that occurs more than once in the text.
    """
    return map_text_batches(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    def sum_by_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    words, word_doc_indices = split_words(texts)
    word_ids = words.indices.to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.dictionary, _SYMBOL_PATTERN
    ).to_numpy()

    raw_lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(raw_lines.flatten(), _WORD_CHARACTER)
    lines, line_doc_indices = filter_parts(raw_lines, has_word)
    _, first_indices = np.unique(
        _factorize_pairs(line_doc_indices, lines.indices.to_numpy()), return_index=True
    )

    counts = [
        sum_by_doc(word_doc_indices),
        sum_by_doc(word_doc_indices, word_lengths[word_ids]),
        sum_by_doc(word_doc_indices, symbol_counts[word_ids]),
        sum_by_doc(line_doc_indices) - sum_by_doc(line_doc_indices[first_indices]),
        sum_by_doc(word_doc_indices[_in_repeated_window(word_ids, word_doc_indices)]),
        sum_by_doc(line_doc_indices),
    ]
    return pa.StructArray.from_arrays(counts, names=STATISTIC_COLUMNS)


def _in_repeated_window(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    last_offset = _WINDOW_WORDS - 1
    starts = np.flatnonzero(doc_indices[:-last_offset] == doc_indices[last_offset:])
    ngram_ids = doc_indices[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_ids = _factorize_pairs(ngram_ids, word_ids[starts + offset])
        # Prune early: an n-gram can only repeat if its prefix does.
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(_WINDOW_WORDS):
        mask[starts + offset] = True
    return mask


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a unique integer code to each distinct pair of 31-bit integers."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]
