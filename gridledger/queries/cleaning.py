"""Cleaning queries and data quality checks for the three datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.columns import QUANTITY_COLUMNS, year_column
from gridledger.functions import fuels, names
from gridledger.functions.dates import parse_day_first_date
from gridledger.functions.numbers import parse_quantity
from gridledger.operators import quality
from gridledger.periods import selected_years
from gridledger.plans.ledger import Ledger
from gridledger.plans.reports import write_report
from gridledger.primitives.joins import union_by_name
from gridledger.sources.tables import read_table
from gridledger.storage.workspace import Workspace


def clean_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed facility-year rows with keys and row IDs for the selected reporting periods."""
    return Ledger(spark, data_dir).numbered_facilities


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed register rows with parsed day-first dates, name keys and fuel families."""
    return Ledger(spark, data_dir).stations


def clean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight headline indicators, with one row per source row and year."""
    return Ledger(spark, data_dir).measures


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantities in each raw facility row and count the parse failures."""
    return quality.parse_quantities(read_table(spark, data_dir, "facility_reports"))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw numeric and date values that failed to parse, by table and column."""
    measure_cols = read_table(spark, data_dir, "state_measures").columns
    year_cols = [
        name
        for name in map(year_column, selected_years().end_years)
        if name in measure_cols
    ]
    parsers_by_table = {
        "facility_reports": dict.fromkeys(QUANTITY_COLUMNS, parse_quantity),
        "station_register": {
            "installed_capacity": parse_quantity,
            "baseline_mwh": parse_quantity,
            "accreditation_start_date": parse_day_first_date,
        },
        "state_measures": dict.fromkeys(year_cols, parse_quantity),
    }
    return union_by_name(
        quality.unreadable_cells(
            read_table(spark, data_dir, table), column_parsers
        ).select(F.lit(table).alias("table_name"), "*")
        for table, column_parsers in parsers_by_table.items()
        if column_parsers
    )


def _union_facility_and_station_column(
    spark: SparkSession, data_dir: str, of_facility: str, of_station: str
) -> DataFrame:
    """Union a facility report column with the corresponding station register column."""
    facilities_df = read_table(spark, data_dir, "facility_reports").select(of_facility)
    return facilities_df.union(
        read_table(spark, data_dir, "station_register").select(of_station)
    )


def _get_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_names_df = _union_facility_and_station_column(
        spark, data_dir, "facility_name", "power_station_name"
    )
    return raw_names_df.toDF("raw_name").filter(F.isnotnull("raw_name")).distinct()


def name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact-match key for every facility and station name."""
    return _get_distinct_names(spark, data_dir).withColumn(
        "name_key", names.name_key("raw_name")
    )


def name_canonical_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the looser canonical and core match keys for every facility and station name."""
    return (
        _get_distinct_names(spark, data_dir)
        .withColumn("name_canonical", names.name_canonical("raw_name"))
        .withColumn("name_core", names.extract_core_name("name_canonical"))
    )


def fuel_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw fuel value with its fuel family and row count."""
    raw_fuels_df = _union_facility_and_station_column(
        spark, data_dir, "primary_fuel", "fuel_source_s"
    ).toDF("fuel_text")
    return raw_fuels_df.groupBy("fuel_text").agg(
        fuels.fuel_family("fuel_text").alias("fuel_family"),
        F.count("*").alias("row_count"),
    )


def facility_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine facility rows with missing keys or inconsistent values, and list their issues."""
    ledger = Ledger(spark, data_dir)
    workspace = Workspace.temporary(spark)
    issues_df = quality.find_facility_issues(
        ledger.facilities, ledger.raw("state_codes")
    )
    quarantined_df = workspace.table("quarantined_facility_rows").replace(issues_df)
    write_report(
        workspace, "facility_issue_counts", quarantined_df.groupBy("issue").count()
    )
    return quarantined_df.select("report_id", "issue", "source_file")


def group_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each company's reported emissions with the sum of its facilities, per file."""
    return quality.reconcile_company_totals(
        read_table(spark, data_dir, "facility_reports")
    )
