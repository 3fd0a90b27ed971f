"""Incremental loads that replay the history in the input tables.

Some loads run twice to simulate a retry after a failure, and must be idempotent.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, RAW_FACILITY_KEY, FILE_POSITION_COLUMNS
from gridledger.functions.numbers import sum_columns
from gridledger.operators import register_changes, views
from gridledger.operators.dimensions import FACILITY_ATTRIBUTES
from gridledger.periods import selected_years
from gridledger.plans import (
    facility_loads,
    geocoding,
    outputs,
    refresh,
    register_loads,
    warehouse,
)
from gridledger.plans.full_run import RunInputs
from gridledger.plans.ledger import Ledger
from gridledger.sources.tables import read_table
from gridledger.storage.scratch import materialize
from gridledger.storage.workspace import Workspace


def _start_of_year(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=UTC)


def _landed_before(year: int) -> Column:
    return F.col("landed_at") < _start_of_year(year)


def period_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows landed before 2023, reload the periods with new rows, and summarise each period."""
    facilities_df = Ledger(spark, data_dir).facilities
    workspace = Workspace.temporary(spark)
    period_col, cutoff_year = "reporting_period", 2023

    initial_df = facility_loads.load_periods(
        workspace, facilities_df.filter(_landed_before(cutoff_year))
    )
    initial_counts_df = materialize(
        initial_df.groupBy(period_col).agg(F.count("*").alias("first_load_rows"))
    )
    facility_loads.load_periods(
        workspace, facilities_df, since=_start_of_year(cutoff_year)
    )
    stored_df = facility_loads.load_periods(
        workspace, facilities_df, since=_start_of_year(cutoff_year)
    )

    summary_df = stored_df.groupBy(period_col).agg(
        (F.count("reloaded_since") > 0).alias("reloaded"),
        F.count("*").alias("row_count"),
        *sum_columns(EMISSIONS),
    )
    return initial_counts_df.join(summary_df, period_col, "right").fillna(
        0, ["first_load_rows"]
    )


def restatement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches by arrival and return the current row per facility, company and period."""
    facilities_df = Ledger(spark, data_dir).facilities
    workspace = Workspace.temporary(spark)
    is_early = _landed_before(2020)
    is_recent = ~_landed_before(2024)
    for batch_filter in (is_early, ~is_early & ~is_recent, is_recent):
        facility_loads.merge_restatements(workspace, facilities_df.filter(batch_filter))
    return facility_loads.merge_restatements(workspace, facilities_df.filter(is_recent))


def dim_facility_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facility dimension from rows landed before 2022, then merge in the later rows."""
    facilities_df = Ledger(spark, data_dir).facilities
    workspace = Workspace.temporary(spark)
    is_early = _landed_before(2022)
    initial_df = facility_loads.merge_facility_dimension(
        workspace, facilities_df.filter(is_early)
    )
    facility_loads.merge_facility_dimension(workspace, facilities_df.filter(~is_early))
    final_df = facility_loads.merge_facility_dimension(
        workspace, facilities_df.filter(~is_early)
    )
    is_new = F.col("facility_id") > initial_df.count()
    return final_df.select("facility_id", *FACILITY_ATTRIBUTES, is_new.alias("is_new"))


def register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored register after merging all published inserts, updates and withdrawals."""
    workspace = Workspace.temporary(spark)
    updates_df = read_table(spark, data_dir, "station_updates")
    register_loads.store_register(
        workspace, read_table(spark, data_dir, "station_register")
    )
    register_loads.merge_register_updates(workspace, updates_df)
    return register_loads.merge_register_updates(workspace, updates_df)


def station_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each station's status and capacity history, with effective dates."""
    history_df = register_changes.build_status_history(
        read_table(spark, data_dir, "station_register"),
        read_table(spark, data_dir, "station_updates"),
    )
    return Workspace.temporary(spark).table("station_history").replace(history_df)


def incremental_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facility links, rematch them against register updates, and return the changes."""
    ledger = Ledger(spark, data_dir)
    workspace = Workspace.temporary(spark)
    register_loads.store_links(workspace, ledger.links)
    return register_loads.rematch(
        workspace, ledger.raw("station_register"), ledger.raw("station_updates")
    )


def geocode_outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility locations after a run during an outage and a rerun clearing cached misses."""
    ledger = Ledger(spark, data_dir)
    workspace = Workspace.temporary(spark)
    cache_df = ledger.raw("geocode_cache")
    responses_df = ledger.raw("geocode_responses")
    initial_df = geocoding.locate_facilities(
        workspace,
        ledger.address_queries,
        cache_df.filter(F.col("cached_at") < _start_of_year(2026)),
        responses_df.filter(F.col("requested_at") < datetime(2026, 4, 4, tzinfo=UTC)),
    )
    rank = F.col("query_rank")
    initial_rank = F.col("first_query_rank")
    initial_ranks_df = materialize(
        initial_df.select(*RAW_FACILITY_KEY, rank.alias("first_query_rank"))
    )
    rerun_df = geocoding.locate_facilities(
        workspace, ledger.address_queries, cache_df, responses_df, forget_misses=True
    )
    outcome = (
        F.when(rank.isNull(), "unlocated")
        .when(initial_rank.isNull(), "recovered")
        .when(rank < initial_rank, "improved")
        .otherwise("kept")
    )
    return initial_ranks_df.join(rerun_df, list(RAW_FACILITY_KEY)).withColumn(
        "outcome", outcome
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files landed by 23 March 2026, then the rest, and return the emissions map with IDs."""
    workspace = Workspace.temporary(spark)
    inputs = RunInputs.read(spark, data_dir)
    early_files_df = inputs.source_files.filter(
        F.col("landed_at") < datetime(2026, 3, 24, tzinfo=UTC)
    )
    years = selected_years()
    initial_edition = refresh.publish_edition(
        workspace, replace(inputs, source_files=early_files_df), years
    )
    initial_row_count = initial_edition.integrated.read(
        outputs.FACILITIES.table
    ).count()
    refresh.publish_edition(workspace, inputs, years)
    final_edition = refresh.publish_edition(workspace, inputs, years)

    row_id_col = "nger_row_id"
    file_positions_df = final_edition.integrated.read(outputs.FACILITIES.table).select(
        *FILE_POSITION_COLUMNS, row_id_col
    )
    fact_df = final_edition.warehouse.read(warehouse.FACILITY_FACT)
    ids_df = fact_df.select(row_id_col, "facility_id", "reporting_entity_id")
    emissions_map_df = final_edition.warehouse.read(views.FACILITY_EMISSIONS_MAP)
    is_new = (F.col(row_id_col) > initial_row_count).alias("is_new")
    return (
        file_positions_df.join(ids_df, row_id_col)
        .join(emissions_map_df, row_id_col)
        .select(
            *FILE_POSITION_COLUMNS,
            *ids_df.columns,
            is_new,
            *emissions_map_df.drop(row_id_col).columns,
        )
    )
