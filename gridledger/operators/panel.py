"""Integrated panel tables at state-year and facility-year grain."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.columns import (
    EMISSIONS,
    GJ,
    INDICATOR_COLUMNS,
    MWH,
    COORDINATE_COLUMNS,
    SCOPE_1,
    SCOPE_2,
    STATE_INTENSITY,
)
from gridledger.functions.numbers import total, sum_columns
from gridledger.operators import matching
from gridledger.operators.indicators import STATE_YEAR_KEY, pivot_measures
from gridledger.periods import DEFAULT_YEARS, YearRange, period_columns
from gridledger.primitives.joins import lookup_join

STATE_PERIOD_KEY = ("state", "reporting_year_start")
SUMMED_QUANTITIES = (MWH, GJ, SCOPE_1, SCOPE_2, EMISSIONS)
STATION_COUNT_COLUMN = "cumulative_renewable_power_station_count"
CAPACITY_COLUMN = "cumulative_renewable_capacity_mw"

# Maps each distinct count to its source column. Names are counted raw, without normalization.
DISTINCT_COUNTS = {
    "facility_count": "facility_name",
    "reporting_entity_count": "reporting_entity",
}


def state_year_totals(facilities: DataFrame) -> DataFrame:
    """Count distinct facilities and companies and sum their quantities, per state and period."""
    count_aggs = [
        F.count_distinct(column).alias(name) for name, column in DISTINCT_COUNTS.items()
    ]
    totals = facilities.groupBy(*STATE_PERIOD_KEY).agg(
        *count_aggs, *sum_columns(*SUMMED_QUANTITIES)
    )
    return finalize_totals(totals)


def finalize_totals(totals: DataFrame) -> DataFrame:
    """Add period columns and emissions intensity to the totals per state and start year."""
    return totals.select(
        "state",
        *period_columns(F.col("reporting_year_start")),
        *DISTINCT_COUNTS,
        *SUMMED_QUANTITIES,
        F.try_divide(EMISSIONS, MWH).alias(STATE_INTENSITY),
    )


def cumulative_capacity(
    stations: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compute the count and capacity of unsuspended stations accredited by the end of each period.

    Stations count from their calendar year of accreditation, and the current suspension status
    applies to all years. A state has no rows before its first station. Each period is an aggregate
    column until the last step, which avoids joining stations to periods or exploding them.
    """
    accreditation_year = F.col("accreditation_start_year")
    station_name = F.col("power_station_name")
    accredited = stations.filter(
        matching.is_unsuspended() & (accreditation_year <= years.end_year)
    )
    per_name = accredited.groupBy("state", station_name).agg(
        F.min(accreditation_year).alias("accreditation_start_year"),
        *[
            F.sum(
                F.when(accreditation_year <= year, F.col("installed_capacity"))
            ).alias(f"mw_{year}")
            for year in years.end_years
        ],
    )
    period_aggs = [
        F.struct(
            F.lit(year - 1).alias("start_year"),
            F.count(F.when(accreditation_year <= year, station_name)).alias(
                STATION_COUNT_COLUMN
            ),
            total(f"mw_{year}").alias(CAPACITY_COLUMN),
            (F.min(accreditation_year) <= year).alias("has_begun"),
        )
        for year in years.end_years
    ]
    per_state = per_name.groupBy("state").agg(F.array(*period_aggs).alias("periods"))
    return (
        per_state.select("state", F.inline("periods"))
        .filter("has_begun")
        .select(
            "state",
            *period_columns(F.col("start_year")),
            STATION_COUNT_COLUMN,
            CAPACITY_COLUMN,
        )
    )


def integrated_state_year(
    facilities: DataFrame,
    stations: DataFrame,
    measures: DataFrame,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Join electricity and emissions totals with renewable capacity and economic indicators.

    There is one row for each state and period that has facility rows. A ratio is null where an
    operand is missing or the divisor is 0.
    """
    capacity = cumulative_capacity(stations, years).select(
        *STATE_YEAR_KEY, STATION_COUNT_COLUMN, CAPACITY_COLUMN
    )
    panel = lookup_join(state_year_totals(facilities), capacity, STATE_YEAR_KEY)
    panel = lookup_join(panel, pivot_measures(measures), STATE_YEAR_KEY)
    businesses_col = "total_businesses_count"
    earners_col = "employee_income_earners_count"
    return panel.withColumns(
        {
            "renewable_capacity_mw_per_1000_businesses": F.try_divide(
                CAPACITY_COLUMN, businesses_col
            )
            * 1000,
            "electricity_mwh_per_income_earner": F.try_divide(MWH, earners_col),
            "emissions_t_co2_e_per_income_earner": F.try_divide(EMISSIONS, earners_col),
        }
    )


def consolidated_facility_year(
    facilities: DataFrame,
    stations: DataFrame,
    measures: DataFrame,
    geocode_names: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Enrich each facility row with its station link and the indicators for its state and year.

    ``geocode_names`` adds coordinates to the distinct names. Coordinates and links are attached in
    the same join, so the facility rows are shuffled once for both.
    """
    links = matching.link_facilities(
        facilities, matching.station_index(stations), geocode_names
    )
    return lookup_join(links, pivot_measures(measures), STATE_YEAR_KEY).select(
        *facilities.columns,
        *matching.CANDIDATE_COLUMNS,
        *matching.MATCHED_COLUMNS,
        *matching.OUTCOME_COLUMNS,
        *INDICATOR_COLUMNS,
        *(COORDINATE_COLUMNS if geocode_names else ()),
    )
