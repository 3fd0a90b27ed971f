"""Tests for physical plan properties needed at scale: pushdown, shuffles and skew handling."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, MWH
from gridledger.models.emissions_estimator import EmissionsEstimator
from gridledger.operators import emitters, facts, geocoding, matching, views
from gridledger.plans import register_loads
from gridledger.plans.warehouse import publish_view
from gridledger.primitives import salting
from gridledger.primitives.joins import lookup_join
from gridledger.queries.catalog import all_queries
from gridledger.sources.delivery import Delivery
from tests import builders
from tests.support import assert_same_table, expected_rows

LAZY_QUERIES = [
    "integrated_state_year",
    "cumulative_capacity",
    "geocode_resolve",
    "geocode_out_of_state",
    "geocode_matched_name_first",
    "indicator_gap_fill",
    "fuel_mix_cube",
    "facility_year_over_year",
    "emissions_grid",
    "csv_scan",
    "clean_facilities",
    "entity_league_table",
    "dim_facility",
    "entity_emissions_bridge",
    "capacity_by_month",
    "geocode_within_state",
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def assert_balanced(df: DataFrame, expected_count: int) -> None:
    """Check the row count and that each partition holds under twice its share of a 48-way split."""
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    assert len(partition_ids) == expected_count
    assert max(Counter(partition_ids.to_pylist()).values()) < 2 * expected_count / 48


@pytest.fixture
def skewed_rows(spark, configure):
    """Lower the AQE skew thresholds to 20 KB and return rows where a third share one name."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    name = F.when(F.col("id") % 3 == 0, "Alder Solar Farm").otherwise(
        F.col("id").cast("string")
    )
    return spark.range(60_000, numPartitions=8).select(
        F.col("id").alias("report_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("important_notes"),
        name.alias("facility_name"),
        F.lit("NSW").alias("state"),
        F.lit("solar").alias("primary_fuel_family"),
        F.lit(2021).alias("reporting_year_end"),
    )


@pytest.fixture
def always_salted(configure):
    """Disable automatic broadcast joins to force salting."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, data_dir, name
):
    plan = get_executed_plan(all_queries()[name](spark, data_dir))
    assert not re.findall("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    # Only partial aggregates of a global sum or range (one row per task) may go to one partition.
    partial_agg_pattern = r"keys=\[\], functions=\[partial_(sum|min)"
    assert not re.findall(rf"SinglePartition.*\n(?!.*{partial_agg_pattern})", plan)


def test_filters_and_projections_are_pushed_down(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(all_queries()["state_year_totals"](spark, data_dir))
    assert "EqualTo(row_type,F)" in plan
    assert "GreaterThanOrEqual(reporting_year_start,2014)" in plan
    assert "important_notes" not in plan
    assert "regexp_replace" not in plan


def test_unused_row_id_adds_no_shuffle_or_join(spark, data_dir):
    plan = get_executed_plan(
        all_queries()["clean_facilities"](spark, data_dir).drop("nger_row_id")
    )
    assert not re.findall("Exchange|Join", plan)


def test_emissions_map_period_filter_uses_dynamic_partition_pruning(spark, data_dir):
    emissions_map = all_queries()["vw_facility_emissions_map"](spark, data_dir)
    plan = get_executed_plan(emissions_map.where("reporting_period = '2020-21'"))
    assert "dynamicpruningexpression(reporting_period_id" in plan


def test_csv_files_are_scanned_once(spark, data_dir):
    assert (
        get_executed_plan(all_queries()["csv_scan"](spark, data_dir)).count("FileScan")
        == 1
    )


def test_top_emitters_does_not_shuffle_facility_rows(spark, data_dir, monkeypatch):
    captured_dfs = []
    original_materialize = emitters.materialize
    monkeypatch.setattr(
        emitters,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    captured_dfs.append(all_queries()["top_emitters"](spark, data_dir))
    name_variants_df, top_emitters_df = (
        df
        for df in captured_dfs
        if any("facility_reports" in path for path in df.inputFiles())
    )
    assert "partial_min(CASE" in get_executed_plan(name_variants_df)
    assert "partitioning" not in get_executed_plan(top_emitters_df)


def test_lookup_join_triggers_skew_optimization_unlike_plain_join(skewed_rows):
    counts = skewed_rows.groupBy("facility_name").count()
    assert "skew=true" not in get_final_plan(
        skewed_rows.join(counts, "facility_name", "left")
    )
    assert "skew=true" in get_final_plan(
        lookup_join(skewed_rows, counts, ["facility_name"])
    )


def test_link_facilities_balances_skewed_key(spark, skewed_rows, many_partitions):
    index = matching.station_index(builders.stations(spark, {}))
    assert_balanced(matching.link_facilities(skewed_rows, index), 60_000)


def test_attach_coordinates_balances_skewed_key(skewed_rows, many_partitions):
    coordinates = {"latitude": F.lit(-30.0), "longitude": F.lit(150.0)}
    locations = geocoding.distinct_facilities(skewed_rows).withColumns(coordinates)
    assert_balanced(geocoding.attach_coordinates(skewed_rows, locations), 60_000)


def test_salting_balances_skewed_key_without_aqe(
    spark, skewed_rows, configure, always_salted
):
    configure({"spark.sql.adaptive.enabled": "false"})
    index = matching.station_index(builders.stations(spark, {}))
    partition_counts = (
        matching.link_facilities(skewed_rows, index)
        .groupBy(F.spark_partition_id())
        .agg(
            F.count("*").alias("rows"),
            F.count_if("facility_match_found").alias("found"),
        )
    )
    max_partition_rows, total_rows, matched_rows = partition_counts.agg(
        F.max("rows"), F.sum("rows"), F.sum("found")
    ).first()
    assert (total_rows, matched_rows) == (60_000, 20_000)
    assert max_partition_rows < 1.5 * 60_000 / 48


def test_rematch_balances_skewed_key(
    spark, skewed_rows, workspace, configure, monkeypatch
):
    station = {"accreditation_code": "SR1"}
    index = matching.station_index(builders.stations(spark, station))
    register_loads.store_links(workspace, matching.link_facilities(skewed_rows, index))
    captured_dfs = []
    original_materialize = register_loads.materialize
    monkeypatch.setattr(
        register_loads,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    register = builders.raw(spark, "station_register", station)
    withdrawal = builders.raw(spark, "station_updates", {**station, "withdrawn": True})
    assert register_loads.rematch(workspace, register, withdrawal).count() == 20_000
    configure({"spark.sql.adaptive.enabled": "false"})
    (flagged_df,) = (df for df in captured_dfs if "is_affected" in df.columns)
    affected_bucket_size = flagged_df.count()
    assert 20_000 <= affected_bucket_size < 22_000
    assert_balanced(flagged_df, affected_bucket_size)


def test_large_file_stays_balanced_after_layout_join(spark, skewed_rows, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    content = (
        b"Reporting entity,Facility name,State,Primary fuel"
        + b"\nA,Dam,SA,Hydro" * 9000
    )
    delivery = Delivery.parse(
        builders.raw(spark, "source_files", {"file_bytes": content})
    )
    assert_balanced(delivery.facility_lines(), 9000)


def test_emissions_estimator_balances_skewed_key(spark, skewed_rows, configure):
    estimator = EmissionsEstimator.fit(
        builders.facilities(spark, {MWH: "2", EMISSIONS: "1"})
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    features = {
        "facility_name_key": F.col("facility_name"),
        "primary_fuel": F.lit(""),
        MWH: F.lit(1),
    }
    assert_balanced(estimator.predict(skewed_rows.withColumns(features)), 60_000)


def test_emissions_map_balances_skewed_key(spark, skewed_rows, workspace, configure):
    keys_df = skewed_rows.selectExpr(
        "report_id",
        "facility_name",
        "report_id nger_row_id",
        "facility_name facility_name_key",
    )
    df = keys_df.join(
        F.broadcast(builders.facilities(spark, {}).drop(*keys_df.columns))
    )
    data = SimpleNamespace(
        facilities=df,
        numbered_facilities=df,
        stations=df,
        measures=df,
        located_links=df.withColumns(
            {name: F.lit(1.0) for name in facts.LOCATED_LINK_COLUMNS[2:]}
        ),
    )
    publish_view(workspace, data, views.FACILITY_EMISSIONS_MAP)
    # Only the period dimension fits under this broadcast threshold.
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "9k",
        }
    )
    assert_balanced(workspace.warehouse.read(views.FACILITY_EMISSIONS_MAP), 60_000)


def test_salted_join_broadcasts_small_lookup_table(
    spark, skewed_rows, configure, always_salted
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    lookup_df = builders.make_df(spark, "state string, state_number int", [("NSW", 1)])
    plan = get_executed_plan(
        salting.salted_lookup_join(skewed_rows, lookup_df, ["state"], ["report_id"])
    )
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "geocode_matched_name_first",
        "facility_quality_flags",
        "vw_facility_emissions_map",
        "top_emitters",
        "stream_match_facilities",
    ],
)
def test_salting_preserves_query_results(spark, data_dir, always_salted, name):
    assert_same_table(
        all_queries()[name](spark, data_dir).toArrow(), expected_rows(data_dir, name)
    )
