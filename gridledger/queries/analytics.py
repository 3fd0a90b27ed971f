"""Reports on emissions and generation."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import analytics, restatements, sketches
from gridledger.plans.ledger import Ledger
from gridledger.storage.workspace import Workspace


def fuel_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of generation, emissions and renewable share by state, period and fuel."""
    return analytics.compute_fuel_mix(Ledger(spark, data_dir).facilities)


def entity_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by emissions in each period, with their share of the total."""
    return analytics.rank_companies_by_emissions(Ledger(spark, data_dir).facilities)


def entity_emissions_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's yearly emissions change, breaking out acquired and sold facilities."""
    ledger = Ledger(spark, data_dir)
    return analytics.build_company_emissions_bridge(ledger.facilities, ledger.years)


def facility_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's generation and emissions year over year."""
    return analytics.compute_year_over_year(Ledger(spark, data_dir).facilities)


def emissions_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each facility's emissions trend and forecast the next period."""
    ledger = Ledger(spark, data_dir)
    return analytics.fit_emissions_trends(ledger.facilities, ledger.years.end_year + 1)


def emissions_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's yearly emissions change into generation, mix and intensity effects."""
    return analytics.decompose_emissions_change(Ledger(spark, data_dir).facilities)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and restated rows inflate emissions per state and period."""
    return restatements.compute_restatement_impact(Ledger(spark, data_dir).facilities)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facility and company counts for every rollup from stored HLL sketches."""
    sketches_df = sketches.build_hll_sketches(Ledger(spark, data_dir).facilities)
    stored_df = (
        Workspace.temporary(spark).table("distinct_sketches").replace(sketches_df)
    )
    return sketches.estimate_distinct_counts(stored_df)


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of facility emissions intensity for each fuel family and period."""
    return sketches.estimate_intensity_percentiles(Ledger(spark, data_dir).facilities)
