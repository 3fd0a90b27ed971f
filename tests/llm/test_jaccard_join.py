"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from gridledger.llm import corpus as corpus_helpers
from gridledger.llm import queries
from gridledger.llm.jaccard import prefixes
from gridledger.llm.jaccard.join import drop_near_duplicates, jaccard_join
from gridledger.llm.jaccard.skipping import BlockIndex, OverlapCounter
from tests.llm.documents import (
    assert_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_sorted_rows,
)


def reference_jaccard_join(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a
        and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    components = reference_connected_components(shingles, edges)
    degrees = Counter(v for edge in edges for v in edge)
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def families(seed: int) -> list[str]:
    """Generate edit chains near the similarity threshold, exact duplicates and shared boilerplate."""
    rng = random.Random(seed)
    boilerplate = prose(25, seed=1000)
    texts = [f"{boilerplate} {prose(rng.randint(0, 90), n)}" for n in range(40)]
    texts += [prose(rng.randint(1, 150), n) for n in range(40, 60)]
    for _ in range(400):
        words = rng.choice([texts[0], *texts[-3:], rng.choice(texts)]).split()
        for _ in range(rng.randint(0, 2)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 2)] = prose(
                rng.randint(0, 2), rng.random()
            ).split()
        texts.append(rng.choice([" ", "\n\t"]).join(words))
    rng.shuffle(texts)
    return [*texts, texts[0].upper()]


def test_query_matches_reference_on_corpus(spark, corpus_dir, corpus):
    expected = reference_jaccard_join({row.doc_id: row.text for row in corpus})
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, corpus_dir))
        == expected
    )


def test_matches_reference_with_small_shards_and_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus_helpers, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(prefixes, "COMMON_PICKS", 2)
    texts = families(seed=1)
    actual = jaccard_join(make_documents(spark, texts), shard_shingles=2000)
    assert collect_sorted_rows(actual) == reference_jaccard_join(dict(enumerate(texts)))


def test_matches_reference_with_custom_shingle_width_and_threshold(spark):
    texts = families(seed=2)
    actual = jaccard_join(
        make_documents(spark, texts), width=2, similarity=0.55, shard_shingles=10_000
    )
    assert collect_sorted_rows(actual) == reference_jaccard_join(
        dict(enumerate(texts)), width=2, percent=55
    )


def test_handles_edge_cases_and_includes_pair_at_exact_threshold(spark, odd_docs):
    words = [f"w{n}" for n in range(14)]
    extra_rows = [(100 + n, " ".join(words[:n])) for n in (14, 12, 10)]
    extra_rows += [
        (200, "X"),
        (201, "É"),
        (202, "é"),
        (203, " "),
        (204, "b"),
        (204, "a"),
        (205, "a"),
    ]
    extra_docs = spark.createDataFrame(
        [*extra_rows, (None, "a")], "doc_id bigint, text string"
    )
    docs = odd_docs.unionByName(extra_docs, allowMissingColumns=True)
    texts_by_id = {
        row.doc_id: row.text for row in odd_docs.dropna(subset="doc_id").collect()
    }
    expected = reference_jaccard_join(texts_by_id | dict(extra_rows))
    assert (114, 10, 112, 1) in expected and (110, 6, 110, 0) in expected
    null_id_rows = [(None, 0, None, 0), (None, 1, None, 0), (None, 1, None, 0)]
    assert_same_rows(
        jaccard_join(with_conflicting_columns(docs)).collect(), expected + null_id_rows
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = prose(200, seed=3)
    docs = make_documents(spark, [f"{text} end", "other words", text, text, None, None])
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(docs.union(docs.filter("doc_id = 1")))
    )
    assert collect_sorted_rows(deduplicated, "doc_id") == [(0,), (1,), (4,), (5,)]
    assert_columns_preserved(deduplicated)


def test_empty_input_returns_no_clusters(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_rejects_invalid_similarity_threshold(no_docs):
    with pytest.raises(ValueError, match="similarity"):
        jaccard_join(no_docs, similarity=0)


def test_block_index_prunes_candidates_by_position_and_size():
    first_positions = np.array([0, 11, 12, 40, 0, 0])
    sizes = np.array([100, 100, 100, 100, 79, 101])
    index = BlockIndex([np.array([7])] * 6, first_positions, sizes, Fraction(4, 5))
    assert index.candidates(np.array([7]), first=0, size=100).tolist() == [0, 1]
    assert index.candidates(np.array([7]), first=12, size=100).tolist() == []


def test_overlap_counter_looks_up_only_changed_shingles_for_similar_set(monkeypatch):
    counter = OverlapCounter([np.arange(100), np.arange(10, 110)])
    candidate_ids = np.array([0, 1])
    assert counter.of(np.arange(100), candidate_ids).tolist() == [100, 90]

    lookup_counts, original_count = [], counter._count
    monkeypatch.setattr(
        counter,
        "_count",
        lambda shingles, candidates: (
            lookup_counts.append(len(shingles) * len(candidates))
            or original_count(shingles, candidates)
        ),
    )
    assert counter.of(np.arange(2, 102), candidate_ids).tolist() == [98, 92]
    assert sum(lookup_counts) == 4 * len(candidate_ids)
