"""Tests for model accuracy on holdout data and behaviour on edge cases."""

from statistics import mean, median

import pyarrow.parquet as pq
import pytest

from gridledger.columns import EMISSIONS, MWH
from gridledger.models.emissions_estimator import EmissionsEstimator
from gridledger.models.fuel_classifier import FuelClassifier
from gridledger.models.link_scorer import LinkScorer, evaluate_link_scores
from gridledger.queries import predictions
from tests.builders import utc_datetime, facilities, make_df, raw
from tests.support import expected_rows, collect_sorted_rows, shared_data_dir


@pytest.fixture(scope="module")
def clean_rows():
    rows = expected_rows(shared_data_dir("sf0.01"), "clean_facilities").to_pylist()
    return {row["report_id"]: row for row in rows}


def area_under_roc(scores: list[tuple[float, bool]]) -> float:
    return mean(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score, label in scores
        if label
        for neg_score, other_label in scores
        if not other_label
    )


def test_link_scorer_meets_auc_and_accuracy_thresholds_on_holdout(spark):
    folder = shared_data_dir("sf0.01")
    labels = {
        review["review_id"]: review["same_site"]
        for review in pq.read_table(f"{folder}/match_reviews.parquet").to_pylist()
        if review["same_site"] is None or review["reviewed_at"] >= utc_datetime(2026, 5)
    }
    scored = collect_sorted_rows(predictions.match_scorer(spark, folder))
    assert [review_id for review_id, _, _ in scored] == sorted(labels)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    labelled_scores = [
        (score, labels[key]) for key, score, _ in scored if labels[key] is not None
    ]
    assert area_under_roc(labelled_scores) >= 0.9
    assert mean((score >= 0.5) == label for score, label in labelled_scores) >= 0.87


@pytest.mark.parametrize(
    ("verdicts", "predicted"), [([], True), ([False], False), ([True], True)]
)
def test_link_scorer_handles_empty_or_single_class_training_data(
    spark, verdicts, predicted
):
    scorer = LinkScorer.fit(
        raw(spark, "match_reviews", *[{"same_site": v} for v in verdicts])
    )
    (scored,) = scorer.score(raw(spark, "match_reviews", {})).collect()
    assert 0 < scored["score"] < 1
    assert scored["predicted_same"] is predicted


def test_link_score_metrics_match_reference_values(spark):
    scores = [(0.9, True), (0.6, False), (0.6, True), (0.4, True), (0.1, False)]
    rows = [(score, label, score >= 0.5) for score, label in [*scores, (0.5, None)]]
    scored = make_df(
        spark, "score double, same_site boolean, predicted_same boolean", rows
    )
    assert tuple(evaluate_link_scores(scored).first()) == pytest.approx(
        (5, 0.6, area_under_roc(scores))
    )


def test_fuel_classifier_meets_accuracy_threshold_on_holdout_state(spark, clean_rows):
    predicted = collect_sorted_rows(
        predictions.fuel_family_classifier(spark, shared_data_dir("sf0.01"))
    )
    assert {report_id: role for report_id, role, _ in predicted} == {
        report_id: "impute" if row["primary_fuel_family"] == "unknown" else "holdout"
        for report_id, row in clean_rows.items()
        if row["primary_fuel_family"] == "unknown" or row["state"] == "QLD"
    }
    assert not {None, "unknown"} & {family for _, _, family in predicted}
    assert 0.75 <= mean(
        family == clean_rows[report_id]["primary_fuel_family"]
        for report_id, role, family in predicted
        if role == "holdout"
    )


@pytest.mark.parametrize(
    ("training", "family"), [([], None), ([{"primary_fuel": "Wind"}], "wind")]
)
def test_fuel_classifier_predicts_family_for_blank_row_unless_untrained(
    spark, training, family
):
    classifier = FuelClassifier.fit(facilities(spark, *training))
    blank_df = facilities(spark, {"facility_name": None, "primary_fuel": None})
    assert collect_sorted_rows(classifier.predict(blank_df), "predicted_family") == [
        (family,)
    ]


def test_emissions_estimator_meets_error_threshold_on_holdout_period(spark, clean_rows):
    predicted = collect_sorted_rows(
        predictions.emissions_imputation(spark, shared_data_dir("sf0.01"))
    )
    assert {report_id: role for report_id, role, _ in predicted} == {
        report_id: "impute" if row[EMISSIONS] is None else "holdout"
        for report_id, row in clean_rows.items()
        if (row[MWH] or 0) > 0
        and (row[EMISSIONS] is None or row["reporting_period"] == "2023-24")
    }
    assert min(estimate for _, _, estimate in predicted) >= 0
    assert 0.2 >= median(
        abs(estimate / clean_rows[report_id][EMISSIONS] - 1)
        for report_id, role, estimate in predicted
        if role == "holdout" and clean_rows[report_id][EMISSIONS] >= 1000
    )


def test_emissions_estimator_uses_most_specific_available_peer_group(spark):
    def make_report(name, fuel, tonnes=None):
        return {
            "facility_name": name,
            "primary_fuel": fuel,
            MWH: "100",
            EMISSIONS: tonnes,
        }

    training_rows = [
        *[make_report("A", "Brown Coal", "120")] * 2,
        make_report("A", "Brown Coal", "9e9"),
        make_report("B", "Black Coal", "90"),
        make_report("C", "Solar", "0"),
        make_report("D", "Gas", "50"),
        make_report("E", "Gas", "50"),
        make_report("F", "Gas", "-5"),
    ]
    test_df = facilities(
        spark,
        make_report("A", "Brown Coal", "1"),
        make_report("A", None),
        make_report("A", "Solar"),
        make_report("New", "BLACK COAL"),
        make_report("New", "Natural Gas"),
        make_report(None, "Wood"),
    )
    predicted = EmissionsEstimator.fit(facilities(spark, *training_rows)).predict(
        test_df
    )
    estimates = [
        tonnes
        for _, tonnes in collect_sorted_rows(
            predicted, "report_id", "predicted_emissions"
        )
    ]
    assert estimates == pytest.approx([120, 120, 0, 90, 50, 90], rel=0.01)

    untrained_predictions = EmissionsEstimator.fit(facilities(spark)).predict(test_df)
    assert set(collect_sorted_rows(untrained_predictions, "predicted_emissions")) == {
        (None,)
    }


def test_fuel_classifier_predicts_minority_class_from_rare_token(spark):
    majority_rows = [
        {"facility_name": f"Place {number} Solar Farm"} for number in range(1000)
    ]
    minority_rows = [
        {"facility_name": "Big Battery Store", "primary_fuel": "Battery"}
    ] * 2
    classifier = FuelClassifier.fit(facilities(spark, *majority_rows, *minority_rows))
    predicted = classifier.predict(facilities(spark, minority_rows[0], {}))
    assert collect_sorted_rows(predicted, "report_id", "predicted_family") == [
        (1, "battery"),
        (2, "solar"),
    ]
