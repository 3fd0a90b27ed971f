"""Queries that backfill a streaming job from an input table and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import matching
from gridledger.periods import selected_years
from gridledger.plans.ledger import Ledger
from gridledger.storage.workspace import Workspace
from gridledger.streaming import (
    facility_files,
    facility_links,
    provider_health,
    state_totals,
)
from gridledger.streaming.arrivals import read_appended
from gridledger.streaming.backfill import backfill


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest facility files as they land and return each file's status, row count and emissions."""
    workspace = Workspace.temporary(spark)
    job = partial(facility_files.load_facility_files, years=selected_years())
    backfill(workspace, job, data_dir, "source_files", "landed_at")
    return facility_files.load_summary(workspace)


def stream_state_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state-year totals, updated incrementally as facility records arrive."""
    workspace = Workspace.temporary(spark)
    job = partial(state_totals.maintain_totals, years=selected_years())
    backfill(workspace, job, data_dir, "facility_reports", "landed_at")
    return workspace.versioned_table(state_totals.TOTALS_TABLE).read()


def stream_match_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match facility records to stations as they arrive and return the links."""
    workspace = Workspace.temporary(spark)
    index = facility_links.store_index(workspace, Ledger(spark, data_dir).stations)
    job = partial(facility_links.link_arrivals, index=index, years=selected_years())
    backfill(workspace, job, data_dir, "facility_reports", "landed_at")
    return read_appended(workspace, facility_links.LINKS_TABLE).select(
        "report_id",
        "candidate_register_id",
        "matched_accreditation_code",
        *matching.OUTCOME_COLUMNS
    )


def stream_geocode_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the response log stream into hourly calls, failures and hit rate per provider."""
    workspace = Workspace.temporary(spark)
    job = provider_health.monitor_providers
    backfill(workspace, job, data_dir, "geocode_responses", "response_id")
    return workspace.versioned_table(provider_health.HOURLY_HEALTH_TABLE).read()
