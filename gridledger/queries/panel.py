"""Queries for the integrated tables and the metrics they are built from."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import indicators, panel, register_changes
from gridledger.periods import selected_years
from gridledger.plans.integration import publish_consolidated
from gridledger.plans.ledger import Ledger
from gridledger.sources.tables import read_table
from gridledger.storage.workspace import Workspace


def integrated_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return electricity, emissions, renewable capacity and economic metrics by state and year."""
    return Ledger(spark, data_dir).state_years


def consolidated_facility_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all facility-years, enriched with station links and state indicators."""
    ledger = Ledger(spark, data_dir)
    return publish_consolidated(
        Workspace.temporary(spark),
        ledger.numbered_facilities,
        ledger.stations,
        ledger.measures,
    )


def state_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total generation, total emissions and emissions intensity by state and period."""
    return panel.state_year_totals(Ledger(spark, data_dir).facilities)


def cumulative_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative accredited renewable stations and capacity by state at each period end."""
    ledger = Ledger(spark, data_dir)
    return panel.cumulative_capacity(ledger.stations, ledger.years)


def capacity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end station counts and capacity by state, excluding suspended stations."""
    return register_changes.compute_monthly_capacity(
        read_table(spark, data_dir, "station_register"),
        read_table(spark, data_dir, "station_updates"),
    )


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the eight headline indicators into columns, with one row per state and year."""
    return indicators.pivot_measures(Ledger(spark, data_dir).measures)


def measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline indicator's coverage of the selected years."""
    return Ledger(spark, data_dir).coverage


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicator values revised in a later release, with the size of each revision."""
    return indicators.find_revisions(
        read_table(spark, data_dir, "state_measures"), selected_years()
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.get_first_published_values(
        read_table(spark, data_dir, "state_measures"), selected_years()
    )


def indicator_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each indicator series to all selected years and interpolate interior gaps."""
    return indicators.fill_gaps(_read_observations(spark, data_dir), selected_years())


def indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's coverage and its correlation with state emissions intensity."""
    return indicators.screen_indicators(
        _read_observations(spark, data_dir), state_year_totals(spark, data_dir)
    )
