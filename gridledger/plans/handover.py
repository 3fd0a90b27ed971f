"""Read processed datasets from upstream job outputs or plain CSV files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.columns import RAW_MEASURE_COLUMNS, COORDINATE_COLUMNS, year_column
from gridledger.operators import cleaning, indicators, panel
from gridledger.periods import DEFAULT_YEARS
from gridledger.plans import outputs
from gridledger.primitives.concurrency import map_concurrently
from gridledger.sources.plain_csv import read_plain_csv
from gridledger.sources.tables import empty_table
from gridledger.storage import files
from gridledger.storage.workspace import Workspace

# Plain CSV files have no source line ids, so these columns are derived from record order.
_RECORD_ID_COLUMNS = {
    outputs.STATIONS.export: "register_id",
    outputs.MEASURES.export: "measure_row_id",
}


def read_inputs(
    workspace: Workspace, names: Collection[str], csv_dir: str | None = None
) -> dict[str, DataFrame]:
    """Read the workspace's exports, or plain CSV files with the same names from ``csv_dir``.

    In ``csv_dir``, each input is a ``<name>.csv`` file or a ``<name>`` directory. Only the geocoded
    dataset may fall back to the workspace export written by the geocoding job. All missing inputs
    are reported in a single ``FileNotFoundError``.
    """
    spark = workspace.spark
    csv_paths, missing_paths = {}, []
    for name in names:
        export = workspace.export(name)
        candidate_paths = (
            [f"{csv_dir}/{name}.csv", f"{csv_dir}/{name}"] if csv_dir else []
        )
        if existing_paths := [
            path for path in candidate_paths if files.exists(spark, path)
        ]:
            csv_paths[name] = existing_paths[0]
        elif (csv_dir and name != outputs.GEOCODED_EXPORT) or not export.exists():
            missing_paths.append(candidate_paths[0] if csv_dir else export.folder)
    if missing_paths:
        raise FileNotFoundError(
            "missing or incomplete inputs:\n  " + "\n  ".join(missing_paths)
        )

    templates = _build_empty_datasets(spark) if csv_paths else {}
    csv_dfs = map_concurrently(
        spark,
        csv_paths,
        lambda name: _read_with_template_schema(templates[name], csv_paths[name], name),
    )
    return {
        name: csv_dfs[name] if name in csv_dfs else workspace.export(name).read()
        for name in names
    }


def read_exported_tables(
    workspace: Workspace, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read the source table of each named export."""
    table_by_export = {
        output.export: output.table for output in outputs.INTEGRATION_OUTPUTS.values()
    }

    def read_source_table(name: str) -> DataFrame:
        if name == outputs.GEOCODED_EXPORT:
            return workspace.geocoded.read(outputs.CONSOLIDATED.table)
        return workspace.integrated.read(table_by_export[name])

    return {name: read_source_table(name) for name in names}


def _read_with_template_schema(template: DataFrame, path: str, name: str) -> DataFrame:
    schema = template.drop("report_id", *_RECORD_ID_COLUMNS.values()).schema
    df = read_plain_csv(
        template.sparkSession, path, schema, _RECORD_ID_COLUMNS.get(name)
    )
    if "report_id" in template.columns:
        df = df.withColumn("report_id", F.col("nger_row_id"))
    return df.select(*template.columns)


def _build_empty_datasets(spark: SparkSession) -> dict[str, DataFrame]:
    """Build a schema template for each dataset by applying the operators to empty inputs."""
    reports = empty_table(spark, "facility_reports").drop("landed_at")
    facilities = cleaning.clean_facilities(
        reports.withColumn("nger_row_id", F.col("report_id"))
    )
    stations = cleaning.clean_stations(empty_table(spark, "station_register"))
    measure_cols = (
        "source_file",
        "state",
        *RAW_MEASURE_COLUMNS,
        year_column(DEFAULT_YEARS.end_year),
    )
    raw_measures = (
        spark.range(0)
        .toDF("measure_row_id")
        .withColumns({name: F.lit("") for name in measure_cols})
    )
    measures = cleaning.clean_measures(raw_measures)
    consolidated = panel.consolidated_facility_year(facilities, stations, measures)
    return {
        outputs.FACILITIES.export: facilities,
        outputs.STATIONS.export: stations,
        outputs.MEASURES.export: measures,
        outputs.COVERAGE.export: indicators.compute_measure_coverage(measures),
        outputs.STATE_YEARS.export: panel.integrated_state_year(
            facilities, stations, measures
        ),
        outputs.CONSOLIDATED.export: consolidated,
        outputs.GEOCODED_EXPORT: consolidated.withColumns(
            {name: F.lit(0.0) for name in COORDINATE_COLUMNS}
        ),
    }
