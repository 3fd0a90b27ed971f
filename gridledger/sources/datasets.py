"""File naming conventions and expected columns for the three published datasets."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.columns import (
    RAW_FACILITY_COLUMNS,
    RAW_MEASURE_COLUMNS,
    RAW_STATION_COLUMNS,
)

FACILITIES = "facilities"
STATIONS = "stations"
MEASURES = "measures"

# The prefix is followed by the period (facility files) or state number and code (indicator files).
FACILITY_FILE_PREFIX = "nger_electricity_"
MEASURE_FILE_PREFIX = "abs_ste_"
REGISTER_FILE_NAME = "cer_historical_accredited_power_stations.csv"

KNOWN_COLUMNS = {
    FACILITIES: RAW_FACILITY_COLUMNS,
    STATIONS: RAW_STATION_COLUMNS,
    MEASURES: RAW_MEASURE_COLUMNS,
}
REQUIRED_COLUMNS = {
    FACILITIES: ("reporting_entity", "facility_name", "state", "primary_fuel"),
    STATIONS: tuple(name for name in RAW_STATION_COLUMNS if name != "station_comment"),
    MEASURES: RAW_MEASURE_COLUMNS,
}


def columns_for_dataset(columns_by_dataset: Mapping[str, Iterable[str]]) -> Column:
    """Look up the sorted column names for each row's ``dataset``, defaulting to an empty array."""
    names = F.array().cast("array<string>")
    for dataset, columns in columns_by_dataset.items():
        names = F.when(F.col("dataset") == dataset, F.lit(sorted(columns))).otherwise(
            names
        )
    return names
