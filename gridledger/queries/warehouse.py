"""Queries that build one warehouse table, view or report directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import emitters, views
from gridledger.plans.ledger import Ledger
from gridledger.plans.warehouse import StarSchema, audit_dropped_rows, publish_view
from gridledger.storage.workspace import Workspace


def _build_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(spark, Ledger(spark, data_dir))


def _publish_and_read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return publish_view(Workspace.temporary(spark), Ledger(spark, data_dir), name)


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension from all three datasets."""
    return _build_star_schema(spark, data_dir).table("dim_state")


def dim_reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting period dimension."""
    return _build_star_schema(spark, data_dir).table("dim_reporting_period")


def dim_abs_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator dimension, including coverage metrics."""
    return _build_star_schema(spark, data_dir).table("dim_abs_measure")


def dim_reporting_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension, deduplicated across spelling variants."""
    return _build_star_schema(spark, data_dir).table("dim_reporting_entity")


def dim_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility dimension with each facility's latest attributes."""
    return _build_star_schema(spark, data_dir).table("dim_facility")


def dim_power_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the power station dimension with one row per register record."""
    return _build_star_schema(spark, data_dir).table("dim_power_station")


def bridge_facility_power_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table of confirmed facility-to-station links."""
    return _build_star_schema(spark, data_dir).table("bridge_facility_power_station")


def fact_nger_facility_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility-year fact table, keyed by facility, company, state and period."""
    return _build_star_schema(spark, data_dir).table("fact_nger_facility_year")


def fact_facility_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location fact table with one coordinate pair and link summary per facility."""
    return _build_star_schema(spark, data_dir).table("fact_facility_location")


def fact_abs_state_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of indicator values, keyed by indicator and state."""
    return _build_star_schema(spark, data_dir).table("fact_abs_state_measure")


def fact_state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of state-year panel metrics, keyed by state and period."""
    return _build_star_schema(spark, data_dir).table("fact_state_year_summary")


def vw_state_year_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the catalog view of headline state-year metrics, backed by stored tables."""
    return _publish_and_read_view(spark, data_dir, views.STATE_YEAR_DASHBOARD)


def vw_facility_emissions_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the catalog view of map-ready facility-years, backed by stored tables."""
    return _publish_and_read_view(spark, data_dir, views.FACILITY_EMISSIONS_MAP)


def dashboard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the state dashboard."""
    return views.preview_dashboard(
        views.select_dashboard_rows(Ledger(spark, data_dir).state_years)
    )


def top_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-emitting facility-years that have a location."""
    ledger = Ledger(spark, data_dir)
    return emitters.top_emitters(ledger.facilities, ledger.stations, ledger.locations)


def warehouse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows, generation and emissions per period to the fact table, with drop reasons."""
    return audit_dropped_rows(Workspace.temporary(spark), Ledger(spark, data_dir))
