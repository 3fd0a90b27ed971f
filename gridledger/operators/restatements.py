"""Deduplication and impact analysis for duplicate and restated facility rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, FACILITY_REPORT_KEY
from gridledger.functions.numbers import total
from gridledger.functions.text import has_text
from gridledger.primitives.grouping import last_per_key
from gridledger.primitives.tasks import filter_without_pushdown


def has_restatement_key() -> Column:
    """Return whether a row has the facility name and company needed to identify restatements."""
    return has_text("facility_name_key") & has_text("reporting_entity_key")


def get_latest_lines(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the most recently ingested row per key, with that key's ``version_count``."""
    version_count = F.count("*").alias("version_count")
    return last_per_key(
        df, FACILITY_REPORT_KEY, ["landed_at", "report_id"], version_count, *aggregates
    )


def compute_restatement_impact(facilities: DataFrame) -> DataFrame:
    """Compute how much superseded rows overstate emissions totals, per state and period.

    Only rows with a facility name and a company are included.
    """
    reports = facilities.select(
        *FACILITY_REPORT_KEY, "landed_at", "report_id", EMISSIONS
    )
    latest = get_latest_lines(
        filter_without_pushdown(reports, has_restatement_key()),
        total(EMISSIONS).alias("in_all"),
    )
    return latest.groupBy("state", "reporting_period").agg(
        (F.sum("version_count") - F.count("*")).alias("superseded_lines"),
        total("in_all").alias("emissions_of_all_lines"),
        total(EMISSIONS).alias("emissions_of_current_lines"),
        (F.try_divide(total("in_all"), total(EMISSIONS)) - 1).alias("overstatement"),
    )
