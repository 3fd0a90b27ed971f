"""Integration job: load raw files into three cleaned tables and build three derived tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators import cleaning, indicators, panel
from gridledger.operators.profiles import count_table_rows
from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.plans import outputs
from gridledger.plans.reports import DataCheckError, write_report, require_same_count
from gridledger.primitives.concurrency import map_concurrently, idle, run_concurrently
from gridledger.primitives.ordering import get_next_id
from gridledger.sources import datasets
from gridledger.sources.delivery import OTHER_CELLS, Delivery, select_files_to_load
from gridledger.storage.database import Database
from gridledger.storage.workspace import Workspace

QUARANTINE_TABLE = "refused_files"


def facilities_of(delivery: Delivery) -> DataFrame:
    """Return a delivery's cleaned facility rows with row ids. Raise if no facility file is usable."""
    if delivery.accepted(datasets.FACILITIES).isEmpty():
        years = delivery.years
        raise DataCheckError(
            f"there is no usable facility file for {years.start_year} to {years.end_year}"
        )
    return _number_and_clean_facilities(delivery)


def _number_and_clean_facilities(delivery: Delivery) -> DataFrame:
    return cleaning.clean_facilities(
        cleaning.add_facility_row_ids(delivery.facility_lines())
    )


def stations_of(delivery: Delivery) -> DataFrame:
    """Return a delivery's cleaned station rows."""
    return cleaning.clean_stations(delivery.station_lines())


def measures_of(delivery: Delivery) -> DataFrame:
    """Return a delivery's headline indicator values."""
    return cleaning.clean_measures(delivery.measure_lines(), delivery.years)


_DATASET_LOADERS: dict[
    str, tuple[outputs.OutputSpec, Callable[[Delivery], DataFrame]]
] = {
    datasets.FACILITIES: (outputs.FACILITIES, facilities_of),
    datasets.STATIONS: (outputs.STATIONS, stations_of),
    datasets.MEASURES: (outputs.MEASURES, measures_of),
}


def validate_files(
    workspace: Workspace, files: DataFrame, years: YearRange = DEFAULT_YEARS
) -> Delivery:
    """Parse the files and record rejected ones in the quarantine table."""
    delivery = Delivery.parse(files, years)
    write_report(workspace, QUARANTINE_TABLE, delivery.refused())
    return delivery


def ingest(
    workspace: Workspace,
    files: DataFrame,
    *dataset_names: str,
    years: YearRange = DEFAULT_YEARS,
) -> dict[str, DataFrame]:
    """Load the given datasets' files into cleaned tables, and return the tables keyed by dataset."""
    delivery = validate_files(
        workspace, select_files_to_load(files, years, *dataset_names), years
    )

    def load_dataset(dataset: str) -> DataFrame:
        output, loader = _DATASET_LOADERS[dataset]
        df = loader(delivery)
        ordered_cols = sorted(df.columns, key=lambda name: name == OTHER_CELLS)
        return workspace.integrated.replace(output.table, df.select(*ordered_cols))

    return map_concurrently(workspace.spark, dataset_names, load_dataset)


def publish_consolidated(
    workspace: Workspace,
    facilities: DataFrame,
    stations: DataFrame,
    measures: DataFrame,
) -> DataFrame:
    """Write the consolidated facility-years and check that the row count matches ``facilities``."""
    consolidated = workspace.integrated.replace(
        outputs.CONSOLIDATED.table,
        panel.consolidated_facility_year(facilities, stations, measures),
    )
    require_same_count(
        "consolidating the facilities", facilities.count(), consolidated.count()
    )
    return consolidated


def publish_derived(workspace: Workspace, years: YearRange = DEFAULT_YEARS) -> None:
    """Build the coverage, consolidated and panel tables from the three stored cleaned tables."""
    database = workspace.integrated
    facilities, stations, measures = (
        database.read(output.table)
        for output in (outputs.FACILITIES, outputs.STATIONS, outputs.MEASURES)
    )
    coverage = indicators.compute_measure_coverage(measures, years)
    state_years = panel.integrated_state_year(facilities, stations, measures, years)
    run_concurrently(
        workspace.spark,
        lambda: publish_consolidated(workspace, facilities, stations, measures),
        lambda: database.replace(outputs.COVERAGE.table, coverage),
        lambda: database.replace(outputs.STATE_YEARS.table, state_years),
    )


def run_integration(
    workspace: Workspace,
    files: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    meanwhile: Callable[[], object] = idle,
) -> DataFrame:
    """Publish the six integration outputs as tables and as sorted CSV. Return their row counts.

    ``meanwhile`` is a callback that depends only on the tables and runs concurrently with the CSV
    exports.
    """
    ingest(workspace, files, *_DATASET_LOADERS, years=years)
    return _publish_outputs(workspace, years, meanwhile)


def extend_integration(
    workspace: Workspace,
    earlier: Database,
    files: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    meanwhile: Callable[[], object] = idle,
) -> DataFrame:
    """Union a previous run's cleaned tables with the rows from new files, and publish the outputs.

    Only the new files are parsed, and their facility row ids continue the existing sequence. See
    :func:`run_integration` for ``meanwhile``.
    """
    delivery = validate_files(
        workspace, select_files_to_load(files, years, *_DATASET_LOADERS), years
    )
    facilities = _number_and_clean_facilities(delivery)
    id_offset = get_next_id(earlier.read(outputs.FACILITIES.table), "nger_row_id") - 1
    new_rows_by_output = {
        outputs.FACILITIES: facilities.withColumn(
            "nger_row_id", F.col("nger_row_id") + id_offset
        ),
        outputs.STATIONS: stations_of(delivery),
        outputs.MEASURES: measures_of(delivery),
    }
    workspace.integrated.replace_all(
        {
            output.table: earlier.read(output.table).unionByName(new_rows)
            for output, new_rows in new_rows_by_output.items()
        }
    )
    return _publish_outputs(workspace, years, meanwhile)


def _publish_outputs(
    workspace: Workspace, years: YearRange, meanwhile: Callable[[], object]
) -> DataFrame:
    publish_derived(workspace, years)
    tables = {
        name: workspace.integrated.read(name) for name in outputs.INTEGRATION_OUTPUTS
    }
    export_tasks = [
        partial(output.write_export, workspace, tables[name])
        for name, output in outputs.INTEGRATION_OUTPUTS.items()
    ]
    run_concurrently(workspace.spark, *export_tasks, meanwhile)
    return write_report(workspace, "integration_row_counts", count_table_rows(tables))


def is_published(workspace: Workspace) -> bool:
    """Return whether all of the job's outputs have been fully written."""
    exports = (
        workspace.export(output.export)
        for output in outputs.INTEGRATION_OUTPUTS.values()
    )
    return workspace.integrated.holds(outputs.INTEGRATION_OUTPUTS) and all(
        export.exists() for export in exports
    )


def attach(workspace: Workspace) -> dict[str, DataFrame]:
    """Register the job's stored tables in this session's catalog."""
    return workspace.integrated.attach_all(outputs.INTEGRATION_OUTPUTS)
