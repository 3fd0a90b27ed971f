"""The warehouse's two analytical views and the reports derived from them.

In the catalog, each view is defined as SQL over the stored tables. The views expose no surrogate
keys, so an ad hoc report can produce the same rows from natural keys without building the warehouse.
"""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import (
    EMISSIONS,
    MWH,
    PERIOD_COLUMNS,
    COORDINATE_COLUMNS,
    STATE_INTENSITY,
)
from gridledger.functions.numbers import sum_columns
from gridledger.functions.text import has_text
from gridledger.primitives.ordering import top_rows
from gridledger.primitives.tasks import filter_without_pushdown

STATE_YEAR_DASHBOARD = "vw_state_year_dashboard"
FACILITY_EMISSIONS_MAP = "vw_facility_emissions_map"

_DASHBOARD_COLUMNS = (
    "state",
    *PERIOD_COLUMNS,
    "facility_count",
    "reporting_entity_count",
    MWH,
    EMISSIONS,
    STATE_INTENSITY,
    "cumulative_renewable_capacity_mw",
    "business_entries_count",
    "business_exits_count",
    "mean_employee_income_aud",
    "total_businesses_count",
)
_MAP_COLUMNS = (
    "nger_row_id",
    "facility_name",
    "state",
    "reporting_period",
    MWH,
    EMISSIONS,
    *COORDINATE_COLUMNS,
    "matched_is_renewable_power_station",
)

# SQL template for each view, with a {placeholder} for each qualified table name.
VIEWS = {
    STATE_YEAR_DASHBOARD: "SELECT "
    + ", ".join(_DASHBOARD_COLUMNS)
    + """
        FROM {fact_state_year_summary}
        JOIN {dim_state} USING (state_id)
        JOIN {dim_reporting_period} USING (reporting_period_id)
    """,
    # Salt the join to handle skew: spread a hot facility's rows over {salts} copies of its dimension row.
    FACILITY_EMISSIONS_MAP: "SELECT "
    + ", ".join(_MAP_COLUMNS)
    + """
        FROM (
            SELECT *, pmod(xxhash64(nger_row_id), {salts}) AS salt FROM {fact_nger_facility_year}
        )
        JOIN (
            SELECT *, explode(sequence(0, {salts} - 1)) AS salt
            FROM {dim_facility} LEFT JOIN {fact_facility_location} USING (facility_id)
        ) USING (facility_id, salt)
        JOIN {dim_reporting_period} USING (reporting_period_id)
    """,
}


def get_source_tables(view_name: str) -> list[str]:
    """Return the names of the warehouse tables that a view reads."""
    placeholders = (name for _, name, _, _ in Formatter().parse(VIEWS[view_name]))
    return [name for name in placeholders if name not in (None, "salts")]


def build_view_sql(
    view_name: str, table_names: Mapping[str, str], salt_counts: Mapping[str, int]
) -> str:
    """Render a view's SQL from its qualified table names and the salt count per hot facility id."""
    map_args = ", ".join(
        f"{int(facility_id)}L, {int(count)}L"
        for facility_id, count in salt_counts.items()
    )
    salt_count_expr = (
        f"coalesce(try_element_at(map({map_args}), facility_id), 1L)"
        if map_args
        else "1L"
    )
    return VIEWS[view_name].format(**table_names, salts=salt_count_expr)


def select_dashboard_rows(panel: DataFrame) -> DataFrame:
    """Select the dashboard view's rows directly from the state-year panel."""
    return filter_without_pushdown(panel, has_text("state")).select(*_DASHBOARD_COLUMNS)


def preview_dashboard(dashboard: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` dashboard rows, ordered by state and year."""
    return top_rows(dashboard, ["state", "reporting_year_start"], limit)


def compute_map_coverage(emissions_map: DataFrame) -> DataFrame:
    """Compute the row count, geocoded row count and total emissions per state and period."""
    return emissions_map.groupBy("state", "reporting_period").agg(
        F.count("*").alias("row_count"),
        F.count_if(_has_coordinates()).alias("located_rows"),
        *sum_columns(EMISSIONS),
    )


def _has_coordinates() -> Column:
    return F.isnotnull("latitude") & F.isnotnull("longitude")
