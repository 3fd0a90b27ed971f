"""Build shingle sets from texts, represented as sorted arrays of 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from gridledger.llm.texts import map_text_batches, split_words
from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer words yields one shingle of all its words. A text without words yields none.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[words.indices.to_numpy()]
    shingle_hashes = _hash_shingles(word_hashes, width)

    sets = []
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        if end - start < width:
            sets.append(_hash_shingles(word_hashes[start:end], max(end - start, 1)))
        else:
            shingles = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
            )
    return sets


def profile_shingle_set(width: int) -> Column:
    """Return each shingle set's ``size``, 128-bit ``digest`` and one sampled shingle, ``pick``.

    Sampling is pseudorandom, so shingles sampled from many texts are the very common ones.
    """

    def profile_batch(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, width)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        samples = [
            shingles[int.from_bytes(digest) % len(shingles)] if len(shingles) else None
            for shingles, digest in zip(sets, digests)
        ]
        columns = [
            pa.array(map(len, sets)),
            pa.array(digests),
            pa.array(samples, pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, names=["size", "digest", "pick"])

    return map_text_batches(profile_batch, "size bigint, digest binary, pick bigint")


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)
