"""Estimate a facility's emissions as its output times the median intensity of its peer group."""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS, FACILITY_KEY, MWH, get_source_order_columns
from gridledger.functions.text import trim_and_lower, has_text
from gridledger.primitives.salting import salted_lookup_join, count_rows_per_key
from gridledger.storage.scratch import materialize
from gridledger.vocabulary import UNKNOWN_FUEL

# Intensities are bucketed into bins 1% wide. Computing medians from the histogram avoids sorting
# the rows and, unlike a quantile sketch, does not depend on how they are partitioned.
_LOG_BIN_DECIMALS = 2

_GLOBAL_PEER_GROUP = "everyone"

# The columns that fully determine a row's peer groups.
_FACILITY_FUEL_KEY = (*FACILITY_KEY, "primary_fuel", "primary_fuel_family")


def _peer_groups() -> dict[str, Column]:
    """Return the peer group keys used to look up a row's intensity, most specific first."""
    family = F.col("primary_fuel_family")
    has_name = has_text("facility_name_key")
    is_unknown_fuel = family == UNKNOWN_FUEL
    return {
        "site_and_fuel": F.when(
            has_name & ~is_unknown_fuel, F.array(*FACILITY_KEY, family)
        ),
        "site": F.when(has_name, F.array(*FACILITY_KEY)),
        "fuel": F.when(~is_unknown_fuel, F.array(trim_and_lower("primary_fuel"))),
        "family": F.array(family),
    }


@dataclass(frozen=True)
class EmissionsEstimator:
    """Emissions model using the median tonnes per MWh of each peer group, with a global fallback."""

    medians: DataFrame
    overall: float | None

    @classmethod
    def fit(cls, facilities: DataFrame) -> "EmissionsEstimator":
        """Fit on rows with positive output and non-negative emissions."""
        training_df = facilities.filter((F.col(MWH) > 0) & (F.col(EMISSIONS) >= 0))
        log_bin = F.round(F.log(F.try_divide(EMISSIONS, MWH)), _LOG_BIN_DECIMALS)
        groups = _peer_groups() | {_GLOBAL_PEER_GROUP: F.array(F.lit(""))}
        group_map = F.create_map(
            *[expr for kind in groups for expr in (F.lit(kind), groups[kind])]
        )
        binned_df = training_df.withColumn(
            "intensity", F.coalesce(F.exp(log_bin), F.lit(0.0))
        )
        histogram = (
            binned_df.select("intensity", F.explode(group_map).alias("kind", "peers"))
            .dropna(subset="peers")
            .groupBy("kind", "peers", "intensity")
            .count()
        )

        window = Window.partitionBy("kind", "peers")
        cumulative_share = F.sum("count").over(window.orderBy("intensity")) / F.sum(
            "count"
        ).over(window)
        upper_bins = histogram.withColumn("reached", cumulative_share).filter(
            F.col("reached") >= 0.5
        )
        medians = materialize(
            upper_bins.groupBy("kind", "peers").agg(
                F.min("intensity").alias("intensity")
            )
        )
        global_row = medians.filter(F.col("kind") == _GLOBAL_PEER_GROUP).first()
        return cls(medians, global_row["intensity"] if global_row else None)

    def predict(self, facilities: DataFrame) -> DataFrame:
        """Add ``predicted_emissions``, computed without using the reported emissions."""
        groups = _peer_groups()
        # The site median may reflect other fuels, so use it only when the row's fuel is unknown.
        groups["site"] = F.when(
            F.col("primary_fuel_family") == UNKNOWN_FUEL, groups["site"]
        )

        distinct_keys = enriched_df = materialize(
            facilities.select(*_FACILITY_FUEL_KEY).distinct()
        )
        for kind, peer_key in groups.items():
            group_medians = self.medians.filter(F.col("kind") == kind)
            group_medians = group_medians.select(
                "peers", F.col("intensity").alias(f"by_{kind}")
            )
            keyed_df = enriched_df.withColumn("peers", peer_key)
            key_counts = count_rows_per_key(
                distinct_keys.select(peer_key.alias("peers"))
            )
            enriched_df = salted_lookup_join(
                keyed_df,
                group_medians,
                ["peers"],
                _FACILITY_FUEL_KEY,
                census=key_counts,
            )
        global_median = F.lit(self.overall).cast("double")
        intensity = F.coalesce(*[f"by_{kind}" for kind in groups], global_median).alias(
            "typical_intensity"
        )
        lookup_df = enriched_df.select(*_FACILITY_FUEL_KEY, intensity)
        joined_df = salted_lookup_join(
            facilities,
            lookup_df,
            _FACILITY_FUEL_KEY,
            get_source_order_columns(facilities),
        )
        estimate = F.col(MWH) * F.col("typical_intensity")
        capped_estimate = F.when(
            estimate > sys.float_info.max, sys.float_info.max
        ).otherwise(estimate)
        return joined_df.select(
            *facilities.columns, capped_estimate.alias("predicted_emissions")
        )


def compute_median_relative_error(
    predictions: DataFrame, min_tonnes: float = 1000
) -> DataFrame:
    """Compute the median relative error over rows that report at least ``min_tonnes``."""
    relative_error = F.abs(F.col("predicted_emissions") - F.col(EMISSIONS)) / F.col(
        EMISSIONS
    )
    return predictions.filter(F.col(EMISSIONS) >= min_tonnes).select(
        F.count("*").alias("row_count"),
        F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
    )
