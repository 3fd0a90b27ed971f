"""The six dimension tables of the warehouse.

Surrogate keys are consecutive from 1, in natural key order. Empty strings are treated as null
throughout the warehouse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import FACILITY_KEY, PERIOD_COLUMNS, get_source_order_columns
from gridledger.functions.names import name_keys
from gridledger.functions.text import empty_as_null, has_text
from gridledger.operators.indicators import MEASURE_LABEL_COLUMNS
from gridledger.primitives.grouping import first_per_key
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.ordering import number_rows
from gridledger.primitives.tasks import filter_without_pushdown

FACILITY_ATTRIBUTES = (
    "facility_name_key",
    "facility_name_canonical",
    "facility_name_core",
    "facility_name",
    "state",
    "row_type",
    "grid_connected",
    "grid",
    "primary_fuel",
    "primary_fuel_family",
)

_COVERAGE_COLUMNS = (
    "first_available_year",
    "last_available_year",
    "available_year_count",
    "state_count",
    "expected_year_count",
    "coverage_ratio",
)


def dim_state(*sources: DataFrame) -> DataFrame:
    """Build the state dimension from the states in all sources, including unknown codes."""
    states = union_by_name(source.select("state") for source in sources).distinct()
    return number_rows(states.filter(has_text("state")), ["state"], "state_id")


def dim_reporting_period(facilities: DataFrame) -> DataFrame:
    """Build the reporting period dimension from the periods that have facility rows."""
    order_columns = ["reporting_year_start", "reporting_year_end", "reporting_period"]
    return number_rows(
        facilities.select(*PERIOD_COLUMNS).distinct(),
        order_columns,
        "reporting_period_id",
    )


def dim_abs_measure(measures: DataFrame, coverage: DataFrame) -> DataFrame:
    """Build the measure dimension, with one row per label variant and coverage row of its code."""
    labels = empty_as_null(measures.select(*MEASURE_LABEL_COLUMNS)).distinct()
    with_coverage = lookup_join(
        labels, coverage.select("measure_code", *_COVERAGE_COLUMNS), ["measure_code"]
    )
    order_columns = [
        "measure_code",
        "parent_description",
        "description",
        *_COVERAGE_COLUMNS,
    ]
    return number_rows(with_coverage, order_columns, "measure_id")


def dim_reporting_entity(facilities: DataFrame) -> DataFrame:
    """Build the entity dimension, with one row per company under the name that sorts first."""
    key = "reporting_entity_key"
    entities = facilities.groupBy(key).agg(
        F.min("reporting_entity").alias("reporting_entity")
    )
    return number_rows(entities.filter(has_text(key)), [key], "reporting_entity_id")


def latest_first_order() -> list[Column]:
    """Return the sort order for deduplicating facility rows: year descending, name ascending."""
    return [-F.col("reporting_year_end"), F.col("facility_name")]


def get_latest_facility_rows(facilities: DataFrame) -> DataFrame:
    """Return the latest row for each facility that has a name and a state.

    The sort columns are retained so the result can be deduplicated again against later rows.
    """
    order_columns = get_source_order_columns(facilities)
    output_columns = [*FACILITY_ATTRIBUTES, "reporting_year_end", *order_columns]
    # The canonical and core name keys are expensive, so compute them after deduplication.
    candidates = facilities.select(*output_columns).drop(
        "facility_name_canonical", "facility_name_core"
    )
    latest = filter_without_pushdown(
        first_per_key(
            candidates, FACILITY_KEY, [*latest_first_order(), *order_columns]
        ),
        has_text("facility_name_key") & has_text("state"),
    )
    _, canonical_key, core_key = name_keys("facility_name")
    return empty_as_null(
        latest.select("*", canonical_key, core_key).select(*output_columns)
    )


def dim_facility(facilities: DataFrame) -> DataFrame:
    """Build the facility dimension from the latest row of each facility with a name and state."""
    latest = get_latest_facility_rows(facilities).select(*FACILITY_ATTRIBUTES)
    return number_rows(latest, FACILITY_KEY, "facility_id")


def dim_power_station(stations: DataFrame) -> DataFrame:
    """Build the station dimension from all register rows, including duplicate or missing codes."""
    order_columns = ["accreditation_code", *get_source_order_columns(stations)]
    return number_rows(empty_as_null(stations), order_columns, "power_station_id")
