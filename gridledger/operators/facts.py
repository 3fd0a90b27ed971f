"""The bridge table and the four fact tables of the warehouse.

Rows whose natural key is missing from a dimension are dropped to preserve referential integrity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.columns import (
    EMISSIONS,
    FACILITY_KEY,
    MWH,
    PERIOD_COLUMNS,
    COORDINATE_COLUMNS,
    QUANTITY_COLUMNS,
    get_source_order_columns,
)
from gridledger.functions.geometry import to_wkt_point
from gridledger.functions.numbers import sum_columns
from gridledger.functions.text import empty_as_null, has_text
from gridledger.operators.matching import METHOD_COLUMN, OUTCOME_COLUMNS, STATUS_COLUMN
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.salting import salted_lookup_join, count_rows_per_key

LOADED = "loaded"

# The natural key used to look up each surrogate key.
NATURAL_KEYS = {
    "facility_id": FACILITY_KEY,
    "reporting_entity_id": ("reporting_entity_key",),
    "state_id": ("state",),
    "reporting_period_id": ("reporting_year_start",),
    "measure_id": ("measure_code",),
    "power_station_id": ("accreditation_code",),
}

_MATCHED_CODE = "matched_accreditation_code"

# The columns of a geocoded row that the bridge table and the location fact require.
LOCATED_LINK_COLUMNS = (
    *FACILITY_KEY,
    *OUTCOME_COLUMNS,
    _MATCHED_CODE,
    *COORDINATE_COLUMNS,
)


def id_column(dimension: DataFrame) -> str:
    """Return the name of a dimension's surrogate key, which is its first column."""
    return dimension.columns[0]


def join_dimension_ids(df: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Add each dimension's surrogate key, keeping only rows that match every dimension."""
    for dimension in dimensions:
        natural_key = NATURAL_KEYS[id_column(dimension)]
        df = lookup_join(
            df,
            dimension.select(id_column(dimension), *natural_key),
            natural_key,
            "inner",
        )
    return df


def bridge_facility_power_station(
    links: DataFrame, dim_facility: DataFrame, dim_power_station: DataFrame
) -> DataFrame:
    """Pair each facility with every station row for its confirmed codes, once per match method."""
    confirmed = links.filter(has_text(_MATCHED_CODE)).select(
        *FACILITY_KEY,
        F.col(_MATCHED_CODE).alias("accreditation_code"),
        *OUTCOME_COLUMNS,
    )
    pairs = join_dimension_ids(confirmed.distinct(), dim_facility, dim_power_station)
    return pairs.select("facility_id", "power_station_id", *OUTCOME_COLUMNS)


def fact_nger_facility_year(
    facilities: DataFrame,
    dim_facility: DataFrame,
    dim_reporting_entity: DataFrame,
    dim_state: DataFrame,
    dim_reporting_period: DataFrame,
) -> DataFrame:
    """Build the fact table of quantities for facility rows with a name, a company and a state."""
    dimensions = (dim_facility, dim_reporting_entity, dim_state, dim_reporting_period)
    df = facilities
    for large_dimension in (dim_facility, dim_reporting_entity):
        natural_key = NATURAL_KEYS[id_column(large_dimension)]
        id_lookup = large_dimension.select(id_column(large_dimension), *natural_key)
        key_counts = count_rows_per_key(facilities.select(*natural_key))
        df = salted_lookup_join(
            df, id_lookup, natural_key, ["nger_row_id"], "inner", census=key_counts
        )
    fact = join_dimension_ids(df, dim_state, dim_reporting_period).select(
        "nger_row_id",
        *map(id_column, dimensions),
        *QUANTITY_COLUMNS,
        "important_notes",
        "source_file",
    )
    return empty_as_null(fact)


def aggregate_facility_locations(geocoded: DataFrame) -> DataFrame:
    """Aggregate each facility's geocoded rows to mean coordinates and one set of link columns.

    The maximum of each link column is taken independently, so values may come from different years.
    """
    link_columns = (
        METHOD_COLUMN,
        STATUS_COLUMN,
        _MATCHED_CODE,
        "matched_is_renewable_power_station",
    )
    return geocoded.groupBy(*FACILITY_KEY).agg(
        *[F.avg(name).alias(name) for name in COORDINATE_COLUMNS],
        to_wkt_point(*map(F.avg, COORDINATE_COLUMNS)).alias("geom_point"),
        *[F.max(name).alias(name) for name in link_columns],
    )


def fact_facility_location(
    geocoded: DataFrame, dim_facility: DataFrame, dim_state: DataFrame
) -> DataFrame:
    """Build the fact table of coordinates and link summaries for facilities in the dimension."""
    summaries = aggregate_facility_locations(geocoded)
    summary_columns = summaries.drop(*FACILITY_KEY).columns
    fact = join_dimension_ids(summaries, dim_facility, dim_state).select(
        "facility_id", "state_id", *summary_columns
    )
    return empty_as_null(fact)


def fact_abs_state_measure(
    measures: DataFrame, dim_abs_measure: DataFrame, dim_state: DataFrame
) -> DataFrame:
    """Build the indicator fact table, repeating each value for every dimension row of its code."""
    fact = join_dimension_ids(measures, dim_abs_measure, dim_state).select(
        *get_source_order_columns(measures),
        "measure_id",
        "state_id",
        "abs_reference_year",
        "value",
        "source_file",
    )
    return empty_as_null(fact)


def fact_state_year_summary(
    panel: DataFrame, dim_state: DataFrame, dim_reporting_period: DataFrame
) -> DataFrame:
    """Build the fact table of metrics from the state-year panel."""
    metric_columns = panel.drop("state", *PERIOD_COLUMNS).columns
    return join_dimension_ids(panel, dim_state, dim_reporting_period).select(
        "state_id", "reporting_period_id", *metric_columns
    )


def dangling_ids(fact: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Return the ``id_column`` and ``id`` of each foreign key missing from its dimension."""
    id_columns = [id_column(dimension) for dimension in dimensions]
    foreign_keys = fact.unpivot([], id_columns, "id_column", "id").distinct()
    dimension_keys = union_by_name(
        dimension.unpivot([], [name], "id_column", "id")
        for dimension, name in zip(dimensions, id_columns)
    )
    return foreign_keys.join(dimension_keys, ["id_column", "id"], "anti")


def find_dropped_rows(facilities: DataFrame, fact: DataFrame) -> DataFrame:
    """Return cleaned facility rows missing from the fact table, with the reason in ``outcome``."""
    reason = (
        F.when(~has_text("facility_name_key"), "no_name")
        .when(~has_text("state"), "no_state")
        .when(~has_text("reporting_entity_key"), "no_entity")
        .otherwise("unexplained")
    )
    return facilities.join(fact, "nger_row_id", "anti").withColumn("outcome", reason)


def summarize_load_outcomes(
    fact: DataFrame, dim_reporting_period: DataFrame, dropped: DataFrame
) -> DataFrame:
    """Aggregate row counts, output and emissions by period and outcome (loaded or drop reason)."""
    loaded = fact.join(dim_reporting_period, "reporting_period_id")
    group_columns = ["reporting_period", "outcome"]
    combined = union_by_name(
        df.select(*group_columns, MWH, EMISSIONS)
        for df in (loaded.withColumn("outcome", F.lit(LOADED)), dropped)
    )
    return combined.groupBy(*group_columns).agg(
        F.count("*").alias("row_count"), *sum_columns(MWH, EMISSIONS)
    )
