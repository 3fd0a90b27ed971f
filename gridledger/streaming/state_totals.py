"""Streaming aggregation of facility reports into state-year totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridledger.functions.numbers import sum_columns
from gridledger.operators import cleaning, panel
from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.primitives.joins import union_by_name
from gridledger.storage.workspace import Workspace
from gridledger.streaming.arrivals import write_snapshots

TOTALS_TABLE = "streamed_state_year_totals"


def maintain_totals(
    workspace: Workspace, reports: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataStreamWriter:
    """Maintain a table that matches the batch totals over all rows received so far.

    Structured Streaming does not support distinct aggregations, so names are deduplicated per
    state and period, then counted in the same aggregation that sums the quantities.
    """
    facilities = cleaning.clean_facilities(cleaning.facility_lines(reports, years))
    quantities = facilities.select(*panel.STATE_PERIOD_KEY, *panel.SUMMED_QUANTITIES)
    distinct_counts = [
        F.count_if(F.col("sighted") == source_column).alias(output_column)
        for output_column, source_column in panel.DISTINCT_COUNTS.items()
    ]
    totals = (
        union_by_name([quantities, _deduplicate_names(facilities)])
        .groupBy(*panel.STATE_PERIOD_KEY)
        .agg(*distinct_counts, *sum_columns(*panel.SUMMED_QUANTITIES))
    )
    return write_snapshots(workspace, TOTALS_TABLE, panel.finalize_totals(totals))


def _deduplicate_names(facilities: DataFrame) -> DataFrame:
    """Return one row per distinct facility or company name in each state and period.

    Streaming deduplication has no map-side combine, so rows are first deduplicated on a salted
    key to reduce skew from hot names.
    """
    dedup_key = [*panel.STATE_PERIOD_KEY, "sighted", "spelling"]
    num_partitions = int(
        facilities.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = F.pmod(F.xxhash64("report_id"), F.lit(num_partitions)).alias("salt")
    name_columns = list(panel.DISTINCT_COUNTS.values())
    names = facilities.unpivot(
        [*panel.STATE_PERIOD_KEY, salt], name_columns, "sighted", "spelling"
    )
    return (
        names.dropna(subset="spelling")
        .dropDuplicates([*dedup_key, "salt"])
        .dropDuplicates(dedup_key)
    )
