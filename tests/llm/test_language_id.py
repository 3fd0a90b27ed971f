"""Tests for recurrent network gradients and language identification on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from gridledger.llm import queries
from gridledger.llm.language_id import (
    identify_languages,
    add_language_spans,
    train_language_model,
)
from gridledger.llm.recurrent import Network
from gridledger.llm.sampling import sample_examples
from tests.llm.documents import (
    assert_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SYLLABLES = {"north": "sk or ju vi nd ær", "south": "la mi ño ta pe co"}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        prose(40, seed, syllables)
        for seed in range(20)
        for syllables in SYLLABLES.values()
    ]
    docs = make_documents(spark, [*texts, None, ""], langs=SYLLABLES)
    unlabelled = make_documents(spark, ["unknown"], langs=[None])
    return train_language_model(
        with_conflicting_columns(docs.union(unlabelled)), steps=40
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(5 * param.astype(float) for param in Network.untrained(3, 4, rng))
    )
    windows = rng.integers(3, size=(7, 5))
    loss_mask = rng.random((7, 5)) < 0.8
    targets = rng.integers(4, size=(7, 5))

    def compute_loss(perturbed_network):
        target_probs = np.take_along_axis(
            perturbed_network.label(windows), targets[:, None], axis=1
        )[:, 0]
        return -np.log(target_probs[loss_mask]).mean()

    for name, gradient in (
        network.gradient(windows, loss_mask, targets)._asdict().items()
    ):
        delta, weights = rng.normal(0, 1e-6, gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * delta}))
            for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_predicts_language_per_byte_in_mixed_text(model):
    north, south = (
        prose(30, 99, syllables).encode()[:60] for syllables in SYLLABLES.values()
    )
    labels = model.network.label(
        np.frombuffer(north + south, np.uint8)[:, None]
    ).argmax(axis=1)
    assert labels[:50].mean() < 0.1 and labels[70:].mean() > 0.9


def test_spans_mark_language_boundaries(spark, model):
    north, south = (prose(400, 99, syllables) for syllables in SYLLABLES.values())
    _, mixed_row = add_language_spans(
        make_documents(spark, ["ñoño", north + south]), model
    ).collect()
    labels = [
        language
        for start, end, language in mixed_row.lang_spans
        for _ in range(start, end)
    ]
    expected = ["north"] * len(north) + ["south"] * len(south)
    assert np.mean(np.equal(labels, expected)) > 0.98


def test_spans_fully_cover_edge_case_texts(odd_docs, no_docs, model):
    labelled = add_language_spans(
        with_conflicting_columns(odd_docs), model, name="label"
    )
    rows = labelled.select("text", "label").collect()
    assert len(rows) == odd_docs.count()
    for text, spans in rows:
        assert [0, *(span.end for span in spans)] == [
            *(span.start for span in spans),
            len(text or ""),
        ]
        assert all(
            span.language != next_span.language
            for span, next_span in zip(spans, spans[1:])
        )
    assert_columns_preserved(labelled, "label")
    assert model.spans(pa.array(["", ""])).to_pylist() == [[], []]
    assert add_language_spans(no_docs, model).collect() == []


def test_probabilities_are_pooled_over_the_whole_text(model):
    text = (
        f"{prose(30_000, 1, SYLLABLES['north'])} {prose(90_000, 2, SYLLABLES['south'])}"
    )
    assert model.probabilities(pa.array(["la", text]))[1] == pytest.approx(
        [0.25, 0.75], abs=0.03
    )


def test_held_out_predictions_are_accurate(spark, corpus_dir, corpus):
    expected_langs = {row.doc_id: row.lang for row in corpus}
    predictions = queries.predicted_languages(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(corpus) and len(is_correct) > 200
    assert np.mean(is_correct) > 0.97


def test_texts_without_letters_are_undetermined(odd_docs, model):
    predictions = identify_languages(with_conflicting_columns(odd_docs), model)
    rows = predictions.collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_columns_preserved(predictions, "lang_pred", "score")


def test_predicts_undetermined_without_training_data(odd_docs, no_docs, model):
    predictions = identify_languages(odd_docs, train_language_model(no_docs))
    assert set(collect_sorted_rows(predictions, "lang_pred", "score")) == {("und", 0)}
    assert identify_languages(no_docs, model).collect() == []


def test_sample_is_bounded_and_class_balanced(spark):
    docs = make_documents(spark, ["abcdefghij"] * 1000, langs=["rare", *["common"] * 9])
    labels = docs.withColumnRenamed("lang", "label")
    examples = sample_examples(docs.union(docs), labels, rows=60, excerpt_bytes=4)
    assert len(examples) == 60
    assert set(examples) == {(b"defg", "rare", 100), (b"defg", "common", 900)}
    assert 20 <= sum(example.label == "rare" for example in examples) <= 40
