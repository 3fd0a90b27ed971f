"""Tests for text statistics, quantile sketches and the derived quality thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.llm import quantile_sketch, queries
from gridledger.llm.corpus import read_labels
from gridledger.llm.quality_rules import (
    apply_quality_rules,
    filter_passing_documents,
    compute_document_statistics,
)
from gridledger.llm.text_statistics import STATISTIC_COLUMNS
from tests.llm.documents import (
    assert_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
    )


def test_statistics_match_reference_on_random_text(spark):
    rng = random.Random(0)
    fragments = ["a", "é", "#", "<>", " ", " ", "\n", "\n", "\r", "\x0b", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            compute_document_statistics(make_documents(spark, texts)),
            "doc_id",
            *STATISTIC_COLUMNS
        )
        == expected
    )


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 2700).tolist()
    df = spark.createDataFrame(list(enumerate([*values, None])), "n int, value double")
    quantiles = {"zero": 0.05, "low": 0.25, "high": 0.99}
    partial_sketches = quantile_sketch.build_sketches(
        df.withColumn("n", F.col("n") % 7), ["n"], F.col("value")
    )
    merged = quantile_sketch.merge_sketches(partial_sketches, [])
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        quantile_sketch.build_sketches(df, [], F.col("value"))
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    estimates = quantile_sketch.estimate_quantiles(merged, [], quantiles).first()
    assert list(estimates) == pytest.approx(
        [3000, *exact], rel=quantile_sketch.RELATIVE_ERROR
    )


def test_uses_group_thresholds_with_language_fallback(spark):
    def make_symbol_text(seed):
        return prose(80, seed).replace(" ", " #")

    baseline_rows = [
        *[(prose(80, seed), "en", "news") for seed in range(200)],
        *[(make_symbol_text(seed), "en", "code") for seed in range(20)],
        *[(make_symbol_text(seed), None, None) for seed in range(20)],
    ]
    group_keys = [
        ("en", "news"),
        ("en", "code"),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "rare"),
    ]
    texts, langs, sources = zip(
        *[(make_symbol_text(0), *key) for key in group_keys], *baseline_rows
    )
    result_df = apply_quality_rules(
        make_documents(spark, texts, langs, sources), min_group_docs=20
    )
    results = collect_sorted_rows(result_df, "doc_id", "kept", "failed_rules")
    assert [passed for _, passed, _ in results] == [False, True, False, True, False] + [
        True
    ] * 240
    assert "symbols" in results[0][2]


def test_quality_verdicts_query_matches_reference_statistics_and_labels(
    spark, corpus_dir, corpus
):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus_dir).collect()
    }
    assert len(results) == len(corpus)
    for doc in corpus:
        n_words, *_, n_repeated = counts = reference_statistics(doc.text)[:5]
        assert results[doc.doc_id][1:7] == (
            *counts,
            n_words < 50 or 2 * n_repeated > n_words,
        )
    passed_by_label = {0: [], 1: []}
    for label in read_labels(spark, corpus_dir).collect():
        if not results[label.doc_id].base_failed:
            passed_by_label[label.quality].append(results[label.doc_id].kept)
    assert np.mean(passed_by_label[1]) > 0.95 and np.mean(passed_by_label[0]) < 0.05


def test_evaluates_all_edge_case_rows(odd_docs):
    results = apply_quality_rules(with_conflicting_columns(odd_docs)).collect()
    expected = [
        (row.doc_id, *reference_statistics(row.text)) for row in odd_docs.collect()
    ]
    assert_same_rows(
        [(row.doc_id, *(row[n] for n in STATISTIC_COLUMNS)) for row in results],
        expected,
    )
    assert all(row.kept is False for row in results if row.n_words < 50)


def test_filter_returns_only_passing_documents(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [prose(49, 0), prose(50, 1), None])
    )
    passing_df = filter_passing_documents(docs, apply_quality_rules(docs))
    assert collect_sorted_rows(passing_df, "doc_id", "text") == [(1, prose(50, 1))]
    assert_columns_preserved(passing_df)


def test_empty_input_returns_no_results(no_docs):
    assert apply_quality_rules(no_docs).collect() == []
