"""Tests for the approximate reports, checked against exact results."""

from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, MWH
from gridledger.operators import sketches
from gridledger.queries import analytics
from tests.support import expected_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def clean_rows(data_dir):
    return expected_rows(data_dir, "clean_facilities").to_pylist()


def test_approx_distinct_counts_are_within_tolerance_for_every_grouping_set(
    spark, data_dir, clean_rows
):
    groups = defaultdict(list)
    for row in clean_rows:
        for key in product((row["state"], "(all)"), (row["reporting_period"], "(all)")):
            groups[key].append(row)

    estimates = collect_sorted_rows(analytics.approx_distinct_counts(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(groups)
    for state, period, row_count, *approx_counts in estimates:
        rows = groups[state, period]
        facilities = {
            (r["state"], r["facility_name_key"]) for r in rows if r["facility_name_key"]
        }
        companies = {
            r["reporting_entity_key"] for r in rows if r["reporting_entity_key"]
        }
        assert row_count == len(rows)
        assert approx_counts == pytest.approx(
            [len(facilities), len(companies)], rel=0.03
        )


def test_hll_sketches_are_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).select(
        F.lit("NSW").alias("state"),
        (F.col("id") % 7).cast("string").alias("reporting_period"),
        (F.col("id") % 200_000).cast("string").alias("facility_name_key"),
        F.lit("").alias("reporting_entity_key"),
    )
    grand_total = collect_sorted_rows(
        sketches.estimate_distinct_counts(sketches.build_hll_sketches(df))
    )[0]
    assert grand_total == (
        "(all)",
        "(all)",
        600_000,
        pytest.approx(200_000, rel=0.03),
        0,
    )


def test_intensity_percentiles_are_within_rank_error_bound(spark, data_dir, clean_rows):
    groups = defaultdict(list)
    for row in clean_rows:
        if (row[MWH] or 0) > 0 and row[EMISSIONS] is not None:
            key = row["primary_fuel_family"], row["reporting_period"]
            groups[key].append(row[EMISSIONS] / row[MWH])

    estimates = collect_sorted_rows(
        analytics.approx_intensity_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for family, period, count, *values in estimates:
        ranked = list(enumerate(sorted(groups[family, period]), start=1))
        for percentile, value in zip(sketches.PERCENTILES, values):
            rank_errors = [
                abs(rank - count * percentile / 100) for rank, x in ranked if x == value
            ]
            assert min(rank_errors) <= 1 + count / 100
