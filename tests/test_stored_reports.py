"""Tests for the report tables that queries write in addition to their returned result."""

import pytest

from gridledger.queries.catalog import all_queries
from gridledger.storage.workspace import Workspace
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, data_dir, workspace, monkeypatch):
    """Provide a query runner that uses the test workspace and returns (result, stored table)."""
    monkeypatch.setattr(Workspace, "temporary", lambda _: workspace)
    return lambda name, table: (
        all_queries()[name](spark, data_dir),
        workspace.table(table).read(),
    )


def test_issue_counts_match_quality_flags(run):
    flags_df, counts_df = run("facility_quality_flags", "facility_issue_counts")
    assert (
        collect_sorted_rows(counts_df)
        == collect_sorted_rows(flags_df.groupBy("issue").count())
        != []
    )


def test_unreadable_workbooks_are_reported_and_produce_no_cells(run):
    cells_df, unreadable_df = run("workbook_scan", "unreadable_workbooks")
    assert (
        unreadable_df.count() > 0 and cells_df.join(unreadable_df, "file_id").isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("fuel_family_classifier", "fuel_prediction_accuracy"),
        ("emissions_imputation", "emissions_estimate_error"),
    ],
)
def test_models_are_evaluated_on_holdout_rows(run, name, table):
    predictions_df, metrics_df = run(name, table)
    evaluated_count = sum(
        count for (count,) in collect_sorted_rows(metrics_df, "row_count")
    )
    assert 0 < evaluated_count <= predictions_df.filter("role = 'holdout'").count()


def test_link_scorer_reports_accuracy(run):
    _, metrics_df = run("match_scorer", "link_score_quality")
    assert 0.5 < metrics_df.first()["accuracy"] <= 1
