"""Reports on cleaned facility data: fuel mix, company rankings and trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, FACILITY_KEY, MWH
from gridledger.functions.numbers import total, sum_columns
from gridledger.functions.text import has_text
from gridledger.operators.restatements import has_restatement_key
from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.primitives.grouping import with_subtotals
from gridledger.primitives.joins import lookup_join
from gridledger.primitives.ordering import add_running_totals
from gridledger.primitives.salting import salted_lookup_join
from gridledger.primitives.tasks import filter_without_pushdown
from gridledger.storage.scratch import materialize
from gridledger.vocabulary import RENEWABLE_FAMILIES

_YEAR = "reporting_year_end"
_MIN_YEARS_FOR_TREND = 3
_NEGLIGIBLE_TONNES = 1e-4

# Log base for binning output. Outputs in the same or adjacent bins are considered similar.
_OUTPUT_BAND = 1.5


def compute_fuel_mix(facilities: DataFrame) -> DataFrame:
    """Aggregate output and emissions by state, period and fuel family, with all subtotals."""
    keys = ["state", "reporting_period", "primary_fuel_family"]
    group_totals = facilities.groupBy(*keys).agg(
        F.count("*").alias("rows"), *sum_columns(MWH, EMISSIONS)
    )
    renewable_mwh = F.when(
        F.col("primary_fuel_family").isin(*RENEWABLE_FAMILIES), F.col(MWH)
    )
    return with_subtotals(
        group_totals.withColumn("renewable_mwh", renewable_mwh),
        keys,
        F.sum("rows").alias("row_count"),
        *sum_columns(MWH, EMISSIONS),
        F.try_divide(total("renewable_mwh"), total(MWH)).alias("renewable_share"),
        F.try_divide(total(EMISSIONS), total(MWH)).alias("intensity"),
    )


def rank_companies_by_emissions(facilities: DataFrame) -> DataFrame:
    """Rank all companies by emissions in each period, with individual and cumulative shares.

    Companies with equal emissions to three decimal places get the same rank and cumulative share.
    """
    period_col = "reporting_period"
    company_col = "reporting_entity_key"
    facility_name = F.nullif("facility_name_key", F.lit(""))
    company_totals = (
        facilities.filter(has_text(company_col))
        .groupBy(period_col, company_col)
        .agg(
            F.count_distinct(facility_name, "state").alias("facility_count"),
            *sum_columns(EMISSIONS),
            F.round(total(EMISSIONS), 3).alias("level"),
        )
    )
    ranked_df = add_running_totals(
        company_totals,
        within=[period_col],
        order=[F.desc("level"), company_col],
        amounts={"place": F.lit(1), "so_far": F.col(EMISSIONS)},
    )

    last_running_total = F.max_by("so_far", "place")
    tie_groups = ranked_df.groupBy(period_col, "level").agg(
        F.min("place").alias("emissions_rank"), last_running_total.alias("through_rank")
    )
    period_totals = ranked_df.groupBy(period_col).agg(last_running_total.alias("whole"))
    return lookup_join(
        lookup_join(ranked_df, tie_groups, [period_col, "level"]),
        period_totals,
        [period_col],
    ).select(
        period_col,
        company_col,
        "facility_count",
        EMISSIONS,
        "emissions_rank",
        F.try_divide(EMISSIONS, "whole").alias("emissions_share"),
        F.try_divide("through_rank", "whole").alias("cumulative_share"),
    )


def compute_yearly_facility_totals(facilities: DataFrame) -> DataFrame:
    """Sum output and emissions for each named facility and year."""
    yearly_totals = facilities.groupBy(*FACILITY_KEY, _YEAR).agg(
        *sum_columns(MWH, EMISSIONS)
    )
    return filter_without_pushdown(yearly_totals, has_text("facility_name_key"))


def compute_year_over_year(facilities: DataFrame) -> DataFrame:
    """Compute year-over-year ratios per facility, flagging first appearances and reporting gaps."""
    window = Window.partitionBy(*FACILITY_KEY).orderBy(_YEAR)
    previous_year = F.lag(_YEAR).over(window)
    is_consecutive = previous_year == F.col(_YEAR) - 1

    def yoy_ratio(col_name: str) -> Column:
        return F.when(
            is_consecutive, F.try_divide(col_name, F.lag(col_name).over(window))
        )

    presence = F.when(previous_year.isNull(), "first").when(is_consecutive, "continued")
    return compute_yearly_facility_totals(facilities).withColumns(
        {
            "presence": presence.otherwise("returned"),
            "mwh_ratio": yoy_ratio(MWH),
            "emissions_ratio": yoy_ratio(EMISSIONS),
            "is_latest": F.lead(_YEAR).over(window).isNull(),
        }
    )


def fit_emissions_trends(facilities: DataFrame, target_year: int) -> DataFrame:
    """Fit a least-squares line to each facility's yearly emissions and extrapolate to ``target_year``.

    The forecast, in ``forecast_<target_year>``, is floored at zero.
    """
    # Offset years from the target year so that the intercept is the forecast.
    years_from_target = F.col(_YEAR) - target_year
    slope = F.regr_slope(EMISSIONS, years_from_target)
    forecast = F.greatest(F.regr_intercept(EMISSIONS, years_from_target), F.lit(0.0))

    def zero_if_negligible(tonnes: Column) -> Column:
        return F.when(F.abs(tonnes) < _NEGLIGIBLE_TONNES, 0.0).otherwise(tonnes)

    trends = (
        compute_yearly_facility_totals(facilities)
        .groupBy(*FACILITY_KEY)
        .agg(
            F.count("*").alias("year_count"),
            zero_if_negligible(slope).alias("slope"),
            zero_if_negligible(forecast).alias(f"forecast_{target_year}"),
        )
    )
    return trends.filter(F.col("year_count") >= _MIN_YEARS_FOR_TREND)


def decompose_emissions_change(facilities: DataFrame) -> DataFrame:
    """Decompose each state's yearly emissions change into output, fuel mix and intensity effects.

    The effects are applied in that order, starting from the prior year, so they sum exactly to the
    total change. A fuel family with no prior-year data uses its current intensity. Only rows with
    positive output and non-null emissions are included.
    """
    valid_df = facilities.filter((F.col(MWH) > 0) & F.isnotnull(EMISSIONS))
    fuel_totals = valid_df.groupBy("state", _YEAR, "primary_fuel_family").agg(
        *sum_columns(MWH, EMISSIONS)
    )

    def lag_one_year(value: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(_YEAR)
        return F.when(
            F.lag(_YEAR).over(window) == F.col(_YEAR) - 1, F.lag(value).over(window)
        )

    emissions, output = F.col(EMISSIONS), F.col(MWH)
    emissions_at_prior_intensity = output * lag_one_year(
        emissions / output, "state", "primary_fuel_family"
    )
    state_totals = (
        fuel_totals.withColumn(
            "after_mix", F.coalesce(emissions_at_prior_intensity, emissions)
        )
        .groupBy("state", _YEAR)
        .agg(*sum_columns(MWH, EMISSIONS, "after_mix"))
        .withColumns(
            {
                "before": lag_one_year(emissions, "state"),
                "after_output": output * lag_one_year(emissions / output, "state"),
            }
        )
    )
    return state_totals.filter(F.isnotnull("before")).select(
        "state",
        _YEAR,
        (emissions - F.col("before")).alias("emissions_change"),
        (F.col("after_output") - F.col("before")).alias("output_effect"),
        (F.col("after_mix") - F.col("after_output")).alias("fuel_mix_effect"),
        (emissions - F.col("after_mix")).alias("intensity_effect"),
    )


def build_company_emissions_bridge(
    facilities: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Break down each company's year-over-year emissions change into five components.

    Selling a plant lowers a company's total without reducing actual emissions, so ``like_for_like``
    isolates the change at facilities held in both periods. A facility is ``divested`` and
    ``acquired`` when one company stops reporting it and another starts. If several companies report
    the same name in one period, the records must also have the same fuel and similar output. Other
    additions and removals, including renames, are ``opened`` or ``closed``. Rows without a facility
    name or company are excluded.
    """
    company_col = "reporting_entity_key"
    site_year_key = [*FACILITY_KEY, _YEAR]
    year = F.col(_YEAR)
    emissions = F.coalesce(EMISSIONS, F.lit(0.0))
    family_col = "primary_fuel_family"
    records = facilities.select(company_col, *site_year_key, EMISSIONS, MWH, family_col)
    output_bin = F.floor(F.log(_OUTPUT_BAND, F.max(MWH)))
    holdings = materialize(
        filter_without_pushdown(records, has_restatement_key())
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn(_YEAR, year + F.col("age"))
        .filter(year.between(years.start_year + 2, years.end_year))
        .groupBy(company_col, *site_year_key)
        .agg(
            F.sum(F.when(F.col("age") == 0, emissions)).alias("now"),
            F.sum(F.when(F.col("age") == 1, emissions)).alias("before"),
            F.struct(F.max(family_col).alias("fuel"), output_bin.alias("band")).alias(
                "plant"
            ),
        )
    )

    current, previous, plant = map(F.col, ("now", "before", "plant"))
    is_added = previous.isNull()
    is_removed = current.isNull()
    site_changes = holdings.groupBy(*site_year_key).agg(
        (F.greatest(F.count(previous), F.count(current)) > 1).alias("is_shared"),
        F.collect_set(F.when(is_added, plant)).alias("arrivals"),
        F.collect_set(F.when(is_removed, plant)).alias("departures"),
    )
    transfer_candidates = site_changes.filter(
        (F.size("arrivals") > 0) & (F.size("departures") > 0)
    )

    def is_same_site(other: Column) -> Column:
        is_similar = (other["fuel"] == plant["fuel"]) & (
            F.abs(other["band"] - plant["band"]) <= 1
        )
        return ~F.col("is_shared") | is_similar

    counterparts = F.when(is_added, F.col("departures")).when(
        is_removed, F.col("arrivals")
    )
    joined_df = salted_lookup_join(
        holdings, transfer_candidates, site_year_key, [company_col]
    )
    joined_df = joined_df.withColumn(
        "is_sale", F.exists(counterparts, is_same_site).eqNullSafe(True)
    )
    is_sale = F.col("is_sale")
    return joined_df.groupBy(company_col, _YEAR).agg(
        total(previous).alias("previous_emissions"),
        total(current - previous).alias("like_for_like"),
        total(F.when(is_added & is_sale, current)).alias("acquired"),
        total(F.when(is_removed & is_sale, -previous)).alias("divested"),
        total(F.when(is_added & ~is_sale, current)).alias("opened"),
        total(F.when(is_removed & ~is_sale, -previous)).alias("closed"),
        total(current).alias(EMISSIONS),
    )
