"""Approximate distinct counts and percentiles using mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, FACILITY_KEY, MWH
from gridledger.functions.text import has_text
from gridledger.primitives.grouping import with_subtotals

_SKETCH_KEY = ("state", "reporting_period")

# 2 ** 14 HyperLogLog registers take 16 kB and have a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def build_hll_sketches(facilities: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of facilities and companies per state and period."""

    def build_sketch(key_col: str, *extra_cols: str) -> Column:
        return F.hll_sketch_agg(
            F.when(has_text(key_col), F.xxhash64(key_col, *extra_cols)),
            _HLL_PRECISION_BITS,
        )

    return facilities.groupBy(*_SKETCH_KEY).agg(
        F.count("*").alias("row_count"),
        build_sketch(*FACILITY_KEY).alias("facility_sketch"),
        build_sketch("reporting_entity_key").alias("entity_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct facilities and companies at every rollup level by merging the sketches."""
    return with_subtotals(
        sketches,
        _SKETCH_KEY,
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("facility_sketch")).alias(
            "facility_estimate"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("entity_sketch")).alias(
            "entity_estimate"
        ),
    )


def estimate_intensity_percentiles(facilities: DataFrame) -> DataFrame:
    """Estimate percentiles of emissions per MWh by fuel and period, for rows with positive output."""
    producing = facilities.filter((F.col(MWH) > 0) & F.isnotnull(EMISSIONS))
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        F.try_divide(EMISSIONS, MWH), fractions, _PERCENTILE_ACCURACY
    )
    return producing.groupBy("primary_fuel_family", "reporting_period").agg(
        F.count("*").alias("row_count"),
        *[
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(PERCENTILES)
        ],
    )
