"""Tests for closed syncmers against a pure-Python reference implementation."""

import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from gridledger.llm import syncmers
from tests.llm.documents import (
    assert_columns_preserved,
    make_documents,
    prose,
    uses_python_worker,
    with_conflicting_columns,
)


def spark_hash(parts: list[bytes]) -> int:
    """Reproduce Spark's xxhash64, which seeds each part with the hash of the preceding parts."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest - (digest >> 63 << 64)


def reference_hash_codes(text, unit):
    return [
        spark_hash([token.encode()]).to_bytes(8, "little", signed=True)
        for token in re.findall(unit, text or "", re.ASCII)
    ]


def reference_syncmers(hashes, k, s):
    anchors = []
    for start in range(len(hashes) - k + 1):
        smer_hashes = [
            spark_hash(hashes[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, spark_hash(hashes[start : start + k])))
    return anchors


def reference_anchors(text, k=6, s=2, unit=syncmers.WORD_PATTERN):
    hashes = reference_hash_codes(text, unit)
    char_hashes = reference_hash_codes(text, syncmers.CHARACTER_PATTERN)
    return (
        reference_syncmers(hashes, k, s)
        or reference_syncmers(char_hashes, k, s)
        or [(0, spark_hash(hashes))]
    )


@pytest.mark.parametrize(
    "options", [{}, {"k": 5, "s": 3, "unit": syncmers.CHARACTER_PATTERN}]
)
def test_anchors_match_reference_on_edge_case_rows(odd_docs, options):
    fingerprinted_df = syncmers.fingerprint_documents(
        with_conflicting_columns(odd_docs), **options
    )
    rows = fingerprinted_df.select("text", "anchors").collect()
    assert len(rows) == odd_docs.count()
    for text, anchors in rows:
        assert list(map(tuple, anchors)) == reference_anchors(text, **options)
    assert_columns_preserved(fingerprinted_df, "anchors")
    assert not uses_python_worker(fingerprinted_df)


def test_anchors_have_expected_density_and_max_gap(spark):
    anchors = (
        syncmers.fingerprint_documents(make_documents(spark, [prose(5000, 0)]))
        .first()
        .anchors
    )
    assert len(anchors) / 5000 == pytest.approx(2 / 5, abs=0.02)
    assert (
        max(
            current.position - previous.position
            for previous, current in pairwise(anchors)
        )
        <= 4
    )


def test_locates_shared_span_regardless_of_surrounding_text(spark):
    passage = prose(100, seed=1)
    text = f"{prose(20, seed=2)} {passage} {prose(30, seed=3)}"
    pairs = [
        (text, f"{prose(57, seed=4)}\n{passage}"),
        (text, text),
        (text, prose(99, 5)),
        (None, ""),
    ]
    df = syncmers.fingerprint_documents(
        spark.createDataFrame(pairs, "text string, b string")
    )
    left, right = F.col("anchors"), F.col("others")
    shifted, identical, unrelated, empty = (
        syncmers.fingerprint_documents(df, "b", "others")
        .select(
            syncmers.likeness(left, right).alias("likeness"),
            syncmers.find_shared_span(left, right).alias("stretch"),
            syncmers.format_fingerprint(left).alias("written"),
        )
        .collect()
    )
    assert shifted.likeness == pytest.approx(0.47, abs=0.1)
    assert shifted.stretch.shift == 37
    assert 20 <= shifted.stretch.first < 24 and 111 <= shifted.stretch.last <= 114
    assert (
        identical.likeness,
        empty.likeness,
        unrelated.likeness,
        unrelated.stretch,
    ) == (1, 1, 0, None)
    assert identical.written == ",".join(
        f"{pos}:{code % 2**64:X}" for pos, code in reference_anchors(text)
    )


def test_short_text_remains_similar_to_edited_copy(spark):
    # The texts and their overwritten suffixes are synthetic test data.
    texts = [prose(5, seed) for seed in range(20)]
    pairs = [(text, text[: -(len(text) // 4)].ljust(len(text), "x")) for text in texts]
    df = syncmers.fingerprint_documents(
        spark.createDataFrame(pairs, "text string, b string")
    )
    rows = (
        syncmers.fingerprint_documents(df, "b", "others")
        .select("text", "anchors", syncmers.likeness(F.col("anchors"), F.col("others")))
        .collect()
    )
    for text, anchors, similarity in rows:
        assert 0.25 < similarity <= 1
        assert list(map(tuple, anchors)) == reference_anchors(
            text, unit=syncmers.CHARACTER_PATTERN
        )


def test_empty_input_returns_no_fingerprints(no_docs):
    assert syncmers.fingerprint_documents(no_docs).collect() == []
