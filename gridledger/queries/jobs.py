"""End-to-end runs of the main jobs, each returning one of its published outputs."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.functions.text import empty_as_null
from gridledger.operators import views
from gridledger.operators.profiles import profile_columns
from gridledger.periods import selected_years
from gridledger.plans import geocoding, integration, outputs, staging, warehouse
from gridledger.plans.full_run import RunInputs, run_all
from gridledger.plans.ledger import Ledger
from gridledger.sources.tables import read_table
from gridledger.storage.workspace import Workspace


def integrate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the integration job on the raw files, and return the published state-year panel."""
    workspace = Workspace.temporary(spark)
    files_df = read_table(spark, data_dir, "source_files")
    integration.run_integration(workspace, files_df, selected_years())
    return workspace.integrated.read(outputs.STATE_YEARS.table)


def _build_integration_workspace(ledger: Ledger) -> Workspace:
    """Create a temporary workspace and populate its integration database from the input tables."""
    workspace = Workspace.temporary(ledger.spark, compress_exports=True)
    workspace.integrated.replace_all(
        {
            outputs.FACILITIES.table: ledger.numbered_facilities,
            outputs.STATIONS.table: ledger.stations,
            outputs.MEASURES.table: ledger.measures,
        }
    )
    integration.publish_derived(workspace, ledger.years)
    return workspace


def geocode_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the geocoding job on the consolidated facility-years, and return its export."""
    ledger = Ledger(spark, data_dir)
    workspace = _build_integration_workspace(ledger)
    consolidated_df = workspace.integrated.read(outputs.CONSOLIDATED.table)
    workspace.export(outputs.CONSOLIDATED.export).write(consolidated_df)
    input_dfs = map(ledger.raw, ("geocode_cache", "geocode_responses", "state_codes"))
    geocoding.run_geocoding(workspace, *input_dfs)
    return workspace.export(outputs.GEOCODED_EXPORT).read()


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a geocoded snapshot of the integration database, and compare it with the source."""
    ledger = Ledger(spark, data_dir)
    workspace = _build_integration_workspace(ledger)
    consolidated_df = workspace.integrated.read(outputs.CONSOLIDATED.table)
    geocoding.publish_snapshot(workspace, ledger.with_coordinates(consolidated_df))
    return geocoding.compare_snapshot(workspace)


def _build_export_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace with the six exports that the warehouse job reads."""
    workspace = Workspace.temporary(spark, compress_exports=True)
    staging.export_for_staging(workspace, Ledger(spark, data_dir))
    return workspace


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse job on the processed exports, and return the row count of each table."""
    return warehouse.run_warehouse(_build_export_workspace(spark, data_dir))


def staging_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the processed exports, and profile each view's columns, types and missing values."""
    staging.stage_exports(_build_export_workspace(spark, data_dir))
    profiles_df = profile_columns({view: spark.table(view) for view in staging.VIEWS})
    return profiles_df.withColumnRenamed("table_name", "view_name")


def raw_files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs on the raw files, and return the published facility emissions map."""
    workspace = Workspace.temporary(spark)
    run_all(workspace, RunInputs.read(spark, data_dir), selected_years())
    return workspace.warehouse.read(views.FACILITY_EMISSIONS_MAP)


def ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean facilities as sorted CSV, and read them back with their row positions."""
    facilities_df = Ledger(spark, data_dir).numbered_facilities
    export = outputs.FACILITIES.write_export(Workspace.temporary(spark), facilities_df)
    return empty_as_null(export.read_in_order("export_position"))
