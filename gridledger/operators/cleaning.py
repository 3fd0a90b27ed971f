"""Type conversion and key derivation for the raw rows of the three datasets.

The input may come from a batch of files or from a table. Columns that a function does not
recognise, such as ids and ingestion timestamps, are passed through as the leading columns.
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.columns import (
    RAW_FACILITY_COLUMNS,
    RAW_MEASURE_COLUMNS,
    QUANTITY_COLUMNS,
    RAW_STATION_COLUMNS,
    get_source_order_columns,
    year_column,
)
from gridledger.functions import ColumnOrName
from gridledger.functions.dates import parse_day_first_date
from gridledger.functions.fuels import fuel_family
from gridledger.functions.names import name_keys
from gridledger.functions.numbers import parse_quantity
from gridledger.functions.text import trim_and_lower, state_code, trim
from gridledger.periods import DEFAULT_YEARS, YearRange, period_columns
from gridledger.primitives.ordering import number_by_position
from gridledger.vocabulary import HEADLINE_MEASURES

FACILITY_ROW = "F"
COMPANY_TOTAL_ROW = "C"


def facility_lines(reports: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Filter to facility-level rows within the year range, excluding totals."""
    is_facility = F.col("row_type") == FACILITY_ROW
    return reports.filter(is_facility & years.covers(F.col("reporting_year_start")))


def add_facility_row_ids(df: DataFrame) -> DataFrame:
    """Add a sequential, 1-based ``nger_row_id``, ordered by period and then source order."""
    order_columns = get_source_order_columns(df)
    numbered = number_by_position(
        df, ["reporting_year_start", *order_columns], "nger_row_id"
    )
    return numbered.select(*order_columns, *_other_columns(numbered, order_columns))


def clean_facilities(df: DataFrame) -> DataFrame:
    """Parse facility quantities and derive the reporting period, name keys and fuel family."""
    passthrough_columns = _other_columns(
        df, ("source_file", "reporting_year_start", *RAW_FACILITY_COLUMNS)
    )
    return df.select(*passthrough_columns, "source_file", *_facility_columns())


@cache
def _facility_columns() -> tuple[ColumnOrName, ...]:
    return (
        *period_columns(F.col("reporting_year_start")),
        "reporting_entity",
        "facility_name",
        "row_type",
        state_code("state").alias("state"),
        *[parse_quantity(name).alias(name) for name in QUANTITY_COLUMNS],
        "grid_connected",
        "grid",
        "primary_fuel",
        "important_notes",
        *name_keys("facility_name"),
        trim_and_lower("reporting_entity").alias("reporting_entity_key"),
        fuel_family("primary_fuel").alias("primary_fuel_family"),
    )


def clean_stations(df: DataFrame) -> DataFrame:
    """Parse station capacities and start dates, and derive the name keys and fuel family."""
    passthrough_columns = _other_columns(df, (*RAW_STATION_COLUMNS, "source_file"))
    lineage_columns = [name for name in df.columns if name == "source_file"]
    return df.select(*passthrough_columns, *_station_columns(), *lineage_columns)


@cache
def _station_columns() -> tuple[ColumnOrName, ...]:
    start_date = parse_day_first_date("accreditation_start_date")
    return (
        "accreditation_code",
        "power_station_name",
        *name_keys("power_station_name"),
        state_code("state").alias("state"),
        "postcode",
        parse_quantity("installed_capacity").alias("installed_capacity"),
        "fuel_source_s",
        fuel_family("fuel_source_s").alias("fuel_family"),
        start_date.alias("accreditation_start_date"),
        F.year(start_date).alias("accreditation_start_year"),
        trim("suspension_status").alias("suspension_status"),
        parse_quantity("baseline_mwh").alias("baseline_mwh"),
        "station_comment",
    )


def unpivot_year_columns(df: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Unpivot indicator year columns to one row per year, dropping null and non-numeric values."""
    available_years = [
        year for year in years.end_years if year_column(year) in df.columns
    ]
    if not available_years:
        raise ValueError(
            f"the indicators have no column for {years.end_years[0]} to {years.end_years[-1]}"
        )
    values_by_year = F.create_map(
        *[item for year in available_years for item in (F.lit(year), year_column(year))]
    )
    id_columns = [
        *get_source_order_columns(df),
        "state",
        *RAW_MEASURE_COLUMNS,
        "source_file",
    ]
    unpivoted = df.select(
        *id_columns, F.explode(values_by_year).alias("abs_reference_year", "value")
    )
    return unpivoted.withColumn("value", parse_quantity("value")).dropna(subset="value")


def clean_measures(df: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Filter to the headline indicators, unpivot them by year and add ``measure_name``."""
    names_by_code = F.create_map(
        *[F.lit(item) for pair in HEADLINE_MEASURES.items() for item in pair]
    )
    headline_measures = df.filter(F.col("measure_code").isin(*HEADLINE_MEASURES))
    return unpivot_year_columns(headline_measures, years).select(
        *get_source_order_columns(df),
        "state",
        "measure_code",
        names_by_code[F.col("measure_code")].alias("measure_name"),
        "parent_description",
        "description",
        "abs_reference_year",
        "value",
        "source_file",
    )


def _other_columns(df: DataFrame, excluded: Collection[str]) -> list[str]:
    return [name for name in df.columns if name not in excluded]
