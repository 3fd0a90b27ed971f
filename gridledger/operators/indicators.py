"""State economic indicators: pivoting, coverage metrics and gap filling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.columns import (
    INDICATOR_COLUMNS,
    STATE_INTENSITY,
    get_source_order_columns,
)
from gridledger.operators.cleaning import unpivot_year_columns
from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.primitives.joins import lookup_join

YEAR = "abs_reference_year"
STATE_YEAR_KEY = ("state", YEAR)
MEASURE_LABEL_COLUMNS = (
    "measure_code",
    "measure_name",
    "parent_description",
    "description",
)

_SERIES_KEY = ("state", "measure_code")
_MIN_CORRELATION_PAIRS = 3


def _source_order_key(df: DataFrame) -> Column:
    """Encode source order as a single number, which lets Spark aggregate without sorting."""
    leading_col, *row_number_cols = map(F.col, get_source_order_columns(df))
    return (
        leading_col.cast("decimal(19, 0)") * 2**32 + row_number_cols[0]
        if row_number_cols
        else leading_col
    )


def pivot_measures(measures: DataFrame) -> DataFrame:
    """Pivot the headline indicators into columns, with one row per state and year.

    Each cell takes the first value in source order. Every column exists even if it has no data.
    """
    first_value = F.min_by("value", _source_order_key(measures)).alias("value")
    deduplicated = measures.groupBy(*STATE_YEAR_KEY, "measure_name").agg(first_value)
    return deduplicated.groupBy(*STATE_YEAR_KEY).agg(
        *[
            F.max(F.when(F.col("measure_name") == name, F.col("value"))).alias(name)
            for name in INDICATOR_COLUMNS
        ]
    )


def compute_measure_coverage(
    measures: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compute each indicator's coverage of the year range. A year counts if any state has data."""
    expected_year_count = len(years.end_years)
    available = measures.select(*MEASURE_LABEL_COLUMNS, *STATE_YEAR_KEY).distinct()
    coverage = available.groupBy(*MEASURE_LABEL_COLUMNS).agg(
        F.min(YEAR).alias("first_available_year"),
        F.max(YEAR).alias("last_available_year"),
        F.count_distinct(YEAR).alias("available_year_count"),
        F.count_distinct("state").alias("state_count"),
    )
    return coverage.withColumns(
        {
            "expected_year_count": F.lit(expected_year_count),
            "coverage_ratio": F.col("available_year_count") / expected_year_count,
        }
    )


def get_first_published_values(
    df: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the first published ``value`` for each state, indicator code and year that has one."""
    unpivoted = unpivot_year_columns(df.dropna(subset="measure_code"), years)
    first_value = F.min_by("value", _source_order_key(df))
    return unpivoted.groupBy(*_SERIES_KEY, YEAR).agg(first_value.alias("value"))


def find_revisions(df: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Find values whose latest publication differs from the first. The panel uses the first."""
    unpivoted = unpivot_year_columns(df.dropna(subset="measure_code"), years)
    source_order = _source_order_key(df)
    publications = unpivoted.groupBy(*_SERIES_KEY, YEAR).agg(
        F.count("*").alias("publication_count"),
        F.min_by("value", source_order).alias("original_value"),
        F.max_by("value", source_order).alias("latest_value"),
    )
    change = F.col("latest_value") - F.col("original_value")
    return publications.filter(change != 0).withColumn(
        "relative_change", F.try_divide(change, F.abs("original_value"))
    )


def fill_gaps(observed: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Fill each series over the year range by linear interpolation, without extrapolating.

    ``origin`` marks each value as ``observed``, ``interpolated`` or still ``missing``.
    """
    values_by_year = F.map_from_entries(F.collect_list(F.struct(YEAR, "value")))
    series = observed.groupBy(*_SERIES_KEY).agg(values_by_year.alias("by_year"))
    grid = series.withColumn(YEAR, F.explode(F.lit(list(years.end_years))))
    grid = grid.select(
        *_SERIES_KEY, YEAR, F.try_element_at("by_year", YEAR).alias("value")
    )

    year, value = F.col(YEAR), F.col("value")
    point = F.when(value.isNotNull(), F.struct(year, value))
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy(YEAR)
    with_neighbours = grid.withColumns(
        {
            "before": F.last(point, True).over(
                series_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "after": F.first(point, True).over(
                series_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        }
    )
    prev_point = F.col("before")
    next_point = F.col("after")
    fraction = F.try_divide(
        year - prev_point[YEAR], next_point[YEAR] - prev_point[YEAR]
    )
    interpolated = (
        prev_point["value"] + (next_point["value"] - prev_point["value"]) * fraction
    )
    origin = (
        F.when(value.isNotNull(), "observed")
        .when(interpolated.isNotNull(), "interpolated")
        .otherwise("missing")
    )
    return with_neighbours.select(
        *_SERIES_KEY,
        YEAR,
        F.coalesce(value, interpolated).alias("value"),
        origin.alias("origin")
    )


def screen_indicators(observed: DataFrame, state_totals: DataFrame) -> DataFrame:
    """Compute each indicator's coverage and its Pearson correlation with emissions intensity."""
    joined = lookup_join(
        observed, state_totals.select(*STATE_YEAR_KEY, STATE_INTENSITY), STATE_YEAR_KEY
    )
    intensity = F.col(STATE_INTENSITY)
    value = F.when(intensity.isNotNull(), F.col("value"))

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    pair_count = F.count(intensity)
    correlation = F.when(
        (pair_count >= _MIN_CORRELATION_PAIRS)
        & has_variance(value)
        & has_variance(intensity),
        F.try_divide(
            F.covar_pop(value, intensity), F.stddev_pop(value) * F.stddev_pop(intensity)
        ),
    )
    return joined.groupBy("measure_code").agg(
        F.size(F.collect_set(YEAR)).cast("long").alias("year_count"),
        F.count_distinct("state").alias("state_count"),
        pair_count.alias("pair_count"),
        correlation.alias("correlation"),
    )
