"""Column names shared across modules."""

from pyspark.sql import DataFrame

from gridledger.vocabulary import HEADLINE_MEASURES

GJ = "electricity_production_gj"
MWH = "electricity_production_mwh"
SCOPE_1 = "total_scope_1_emissions_t_co2_e"
SCOPE_2 = "total_scope_2_emissions_t_co2_e"
EMISSIONS = "total_emissions_t_co2_e"
REPORTED_INTENSITY = "emission_intensity_t_co2_e_mwh"
QUANTITY_COLUMNS = (GJ, MWH, SCOPE_1, SCOPE_2, EMISSIONS, REPORTED_INTENSITY)

# Total emissions divided by total output, as opposed to the intensity each facility reports.
STATE_INTENSITY = "emissions_intensity_t_co2_e_per_mwh"

PERIOD_COLUMNS = (
    "reporting_period",
    "reporting_year_start",
    "reporting_year_end",
    "abs_reference_year",
)
INDICATOR_COLUMNS = tuple(sorted(HEADLINE_MEASURES.values()))
COORDINATE_COLUMNS = ("latitude", "longitude")

# Reports have no facility id. The warehouse keys facilities on the normalized name, while
# geocoding keys on the raw name, because that spelling is what gets sent to the provider.
FACILITY_KEY = ("facility_name_key", "state")
RAW_FACILITY_KEY = ("facility_name", "state")

# Rows that share this key are duplicates or restatements of each other.
FACILITY_REPORT_KEY = (
    "reporting_period",
    "state",
    "facility_name_key",
    "reporting_entity_key",
)

# Raw columns of each dataset.
RAW_FACILITY_COLUMNS = (
    "reporting_entity",
    "facility_name",
    "row_type",
    "state",
    *QUANTITY_COLUMNS,
    "grid_connected",
    "grid",
    "primary_fuel",
    "important_notes",
)
RAW_STATION_COLUMNS = (
    "accreditation_code",
    "power_station_name",
    "state",
    "postcode",
    "installed_capacity",
    "fuel_source_s",
    "accreditation_start_date",
    "suspension_status",
    "baseline_mwh",
    "station_comment",
)
RAW_MEASURE_COLUMNS = ("measure_code", "parent_description", "description")

FILE_POSITION_COLUMNS = ("file_id", "row_no")
_SOURCE_ORDER_KEYS = (
    FILE_POSITION_COLUMNS,
    ("report_id",),
    ("register_id",),
    ("measure_row_id",),
)


def get_source_order_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that identify a row and define its order in the source.

    Rows read from files are ordered by file id and row number. Rows delivered as a table have
    their own id column.
    """
    available_columns = set(df.columns)
    for order_columns in _SOURCE_ORDER_KEYS:
        if available_columns.issuperset(order_columns):
            return order_columns
    raise ValueError(
        f"lines need one of these column sets to be ordered by: {_SOURCE_ORDER_KEYS}"
    )


def year_column(year: int) -> str:
    """Return the name of the raw indicator column for the given year."""
    return f"y{year}"
