"""Tests for the compression classifier on held-out data and degenerate label sets."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from gridledger.llm import queries
from gridledger.llm.compression_classifier import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from gridledger.llm.corpus import read_labels
from tests.llm.documents import (
    assert_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, shared_data_dir

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(words: int, seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(words, seed).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(junk if n % 4 == 0 else prose)(100, n) for n in range(80)]
    labels = [(n, int(n % 4 > 0)) for n in range(82)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    docs = with_conflicting_columns(make_documents(spark, [*texts, None, ""]))
    return train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), dictionary_bytes=4096
    )


def test_held_out_scores_are_accurate_and_calibrated(spark):
    dataset_dir = shared_data_dir("sf0.1")
    scores = queries.quality_scores(spark, dataset_dir)
    rows = scores.join(read_labels(spark, dataset_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    y_score, y_true = np.array(
        [(row.score, row.quality) for row in rows if row.held_out]
    ).T
    assert (y_score[y_true == 1] >= 0.7).mean() > 0.98 and (
        y_score[y_true == 0] < 0.7
    ).mean() > 0.93
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.01)
    assert ((y_score - y_true) ** 2).mean() < 0.015


def test_corrupted_suffix_lowers_score_of_long_text(model):
    prefix = prose(2000, seed=100)
    clean_score, corrupted_score = model.scores(
        pa.array([prefix, f"{prefix} {junk(8000, 101)}"])
    ).to_pylist()
    assert clean_score > 0.9 and corrupted_score < 0.3


def test_scores_edge_cases_and_rejects_empty_text(odd_docs, model):
    docs = with_conflicting_columns(odd_docs)
    scored = score_quality(docs, model)
    rows = scored.collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= row.score <= 1 if row.text else row.score == 0 for row in rows)
    assert_columns_preserved(scored, "score", "predicted")
    filtered = filter_by_quality_score(docs, model)
    assert [row.text for row in filtered.collect()] == [
        row.text for row in rows if row.predicted
    ]
    assert_columns_preserved(filtered)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([1, 1], 1), ([0], 0), ([0, 1], 0.5)]
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, score):
    docs = make_documents(spark, ["one", "two", ""])
    model = train_quality_model(
        docs, spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA)
    )
    actual = collect_sorted_rows(score_quality(docs, model), "doc_id", "score")
    assert actual == [(0, score), (1, score), (2, 0)]


def test_empty_input_returns_no_scores(no_docs, model):
    assert score_quality(no_docs, model).collect() == []
