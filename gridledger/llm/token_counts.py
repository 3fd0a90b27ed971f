"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token.

Most pre-tokens in natural text appear verbatim in the vocabulary. That does not guarantee a single
token, because the merge rules may not produce that entry. Each vocabulary entry is therefore
encoded once before the job. Those that yield one token are counted directly; the rest go through BPE.
"""

import json
import re
from collections.abc import Sequence
from itertools import repeat
from string import digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridledger.llm.texts import map_text_batches, utf8_bytes
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

# Normalizers and pre-tokenizers for which it is safe to split text with _find_split_points.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
}
_PRE_TOKENIZERS = [
    [{**_BYTE_LEVEL, "use_regex": True}],
    [{**_WORD_SPLIT, "invert": True}, {**_BYTE_LEVEL, "use_regex": False}],
]

_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]

# Per-task cache limit. Once it is reached, entries not used by the current batch are evicted.
_REMEMBERED_PIECES = 600_000


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` using a ``tokenizers`` BPE file.

    No special tokens are added, and a special token already in the text counts as one token. Null
    and empty texts have zero tokens, and long texts are not truncated. Rows are counted
    independently, including duplicates, and an existing ``n_tokens`` column is overwritten. The
    tokenizer file is only needed on the driver.
    """
    return docs.withColumn(
        "n_tokens", map_text_batches(TokenCounter(tokenizer_file).count, "bigint")
    )


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that BPE encodes as exactly one token."""
    model = tokenizer.model
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {token.removesuffix(model.end_of_word_suffix or "") for token in vocab}
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Count tokens by splitting text into roughly word-sized pieces and caching their counts."""

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        if not _is_safe_to_split(config):
            raise ValueError(
                f"{tokenizer_file} is not a BPE tokenizer that splits at words"
            )
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._whole_tokens = find_single_token_pretokens(tokenizer)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._marks = _build_word_boundary_table(config)

        # Consecutive Latin letters form one pre-token, so a per-character lookup can encode them.
        letter_pre_tokens = {
            letter: self._pre_tokens(letter) for letter in _LATIN_LETTERS
        }
        char_map = {
            letter: parts[0]
            for letter, parts in letter_pre_tokens.items()
            if len(parts) == 1
        }
        self._plain_word = re.compile(f" ?[{''.join(char_map)}]+")
        self._spelling = str.maketrans(
            {**char_map, " ": self._pre_tokens(" a")[0][:-1]}
        )
        self._remembered: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        data, text_offsets = utf8_bytes(texts)
        split_mask = _find_split_points(data, self._marks)
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = self._count_pieces(unique_pieces)[pieces.indices.to_numpy()]
        cumulative_counts = np.concatenate(([0], np.cumsum(counts)))
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(split_offsets, text_offsets)])
        )

    def _count_pieces(self, pieces: np.ndarray) -> np.ndarray:
        cache = self._remembered
        counts = np.fromiter(map(cache.get, pieces, repeat(-1)), np.int64, len(pieces))
        is_miss = counts < 0
        counts[is_miss] = self._count_new(
            [piece.decode(errors="replace") for piece in pieces[is_miss]]
        )
        if len(cache) < _REMEMBERED_PIECES:
            cache.update(zip(pieces[is_miss], counts[is_miss].tolist()))
        else:
            self._remembered = dict(zip(pieces, counts.tolist()))
        return counts

    def _count_new(self, pieces: Sequence[str]) -> np.ndarray:
        """Count tokens in uncached pieces. Plain words are encoded in bulk, the rest pre-tokenized."""
        is_plain = np.fromiter(
            map(bool, map(self._plain_word.fullmatch, pieces)), bool, len(pieces)
        )
        pieces, counts = np.array(pieces, object), np.zeros(len(pieces), np.int64)
        words = "\n".join(pieces[is_plain]).translate(self._spelling).split()
        counts[is_plain] = self._count_pre_tokens(words)
        counts[~is_plain] = [self._count_mixed(piece) for piece in pieces[~is_plain]]
        return counts

    def _count_mixed(self, piece: str) -> int:
        segments = self._special.split(piece)
        pre_tokens = [
            token for segment in segments for token in self._pre_tokens(segment)
        ]
        return len(segments) - 1 + sum(self._count_pre_tokens(pre_tokens))

    def _count_pre_tokens(self, pre_tokens: Sequence[str]) -> list[int]:
        single_tokens = self._whole_tokens
        tokenize = self._model.tokenize
        return [
            1 if pre_token in single_tokens else len(tokenize(pre_token))
            for pre_token in pre_tokens
        ]

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [token for token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]


def _find_split_points(data: np.ndarray, boundary_table: np.ndarray) -> np.ndarray:
    """Return a mask, of length ``len(data) + 1``, of UTF-8 byte offsets that no pre-token spans.

    Split points fall before whitespace that follows a visible character, between a single newline
    and a Latin-1 letter, and between a Latin-1 letter and a byte flagged in ``boundary_table``.
    """
    split_mask = np.zeros(len(data) + 1, bool)
    is_space = (data == 0x20) | (data - 0x09 < 5)
    split_mask[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    # Non-ASCII whitespace uses these lead bytes, so do not treat such characters as visible.
    split_mask[2:-1] &= data[:-2] != 0xC2
    split_mask[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)

    is_letter = (data | 0x20) - ord("a") < 26
    # All characters with this lead byte are letters, except the multiplication and division signs.
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    split_mask[1:-1] |= split_mask[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~split_mask[1:-1]) + 1
    split_mask[word_ends] = boundary_table[data[word_ends]]
    return split_mask


def _build_word_boundary_table(config: dict) -> np.ndarray:
    """Build a lookup table of digit and punctuation bytes, excluding those in special tokens."""
    special_chars = "".join(token["content"] for token in config["added_tokens"])
    boundary_bytes = [
        ord(char) for char in digits + punctuation if char not in special_chars
    ]
    return np.isin(np.arange(256), boundary_bytes)


def _is_safe_to_split(config: dict) -> bool:
    """Check whether tokenizing piece by piece gives the same tokens as tokenizing the full text."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    def is_atomic(token: dict) -> bool:
        has_match_options = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        data = np.frombuffer(token["content"].encode(), np.uint8)
        return (
            not has_match_options
            and not _find_split_points(data, _build_word_boundary_table(config)).any()
        )

    return (
        config["model"]["type"] == "BPE"
        and not config["model"]["dropout"]
        and all(step in _NORMALIZERS for step in get_steps("normalizer", "normalizers"))
        and get_steps("pre_tokenizer", "pretokenizers") in _PRE_TOKENIZERS
        and all(map(is_atomic, config["added_tokens"]))
    )
