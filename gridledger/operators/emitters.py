"""Top-N query over the facility emissions map that avoids building the full map.

The top N rows can only belong to the top N facilities, ranked by their highest-emitting row. Those
facilities are selected from one aggregate per name variant, and only their rows are then linked,
ranked and assigned ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import (
    EMISSIONS,
    FACILITY_KEY,
    RAW_FACILITY_KEY,
    MWH,
    COORDINATE_COLUMNS,
)
from gridledger.functions.names import name_key
from gridledger.functions.text import has_text
from gridledger.operators import matching
from gridledger.operators.dimensions import latest_first_order
from gridledger.primitives.concurrency import run_concurrently
from gridledger.primitives.ordering import top_rows
from gridledger.storage.scratch import materialize

# The sort order used to assign nger_row_id.
_ROW_ORDER_COLUMNS = ("reporting_year_start", "report_id")
_IS_RENEWABLE = "matched_is_renewable_power_station"


def top_emitters(
    facilities: DataFrame, stations: DataFrame, locations: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` geocoded facility-years by emissions, as shown on the map."""
    name_variants = materialize(
        _get_top_facility_name_variants(facilities, locations, limit)
    )
    candidates = materialize(
        facilities.join(name_variants, list(RAW_FACILITY_KEY)).select(
            "site",
            *matching.LINK_INPUT_COLUMNS,
            *_ROW_ORDER_COLUMNS,
            "reporting_period",
            MWH,
            EMISSIONS,
            _ranking_key().alias("standing"),
        )
    )
    top_records = top_rows(candidates.dropna(subset="standing"), ["standing"], limit)

    def compute_renewable_flags() -> DataFrame:
        links = matching.link_facilities(
            candidates, materialize(matching.station_index(stations, candidates))
        )
        return links.groupBy("site").agg(F.max(_IS_RENEWABLE).alias(_IS_RENEWABLE))

    flags, row_id = run_concurrently(
        candidates.sparkSession,
        compute_renewable_flags,
        lambda: _compute_row_id(facilities, top_records),
    )
    return top_records.join(flags, "site").select(
        "list_position",
        row_id.alias("nger_row_id"),
        "site.facility_name",
        "state",
        "reporting_period",
        MWH,
        EMISSIONS,
        "site.latitude",
        "site.longitude",
        _IS_RENEWABLE,
    )


def _ranking_key() -> Column:
    """Build an ascending sort key with the highest emissions first, or null without a company."""
    emissions = F.col(EMISSIONS)
    sort_key = F.struct(
        emissions.isNull().alias("unknown"),
        (-emissions).alias("less"),
        *_ROW_ORDER_COLUMNS,
    )
    return F.when(has_text("reporting_entity_key"), sort_key)


def _get_top_facility_name_variants(
    facilities: DataFrame, locations: DataFrame, limit: int
) -> DataFrame:
    """Return all name variants of the geocoded facilities with the top-ranked rows.

    Each has a ``site`` struct with the facility's key, latest name and mean coordinates.
    """
    name_variants = facilities.groupBy(*RAW_FACILITY_KEY).agg(
        F.count("*").alias("rows"),
        F.max("reporting_year_end").alias("reporting_year_end"),
        F.min(_ranking_key()).alias("best"),
    )
    geocoded = name_variants.join(locations, list(RAW_FACILITY_KEY))
    keyed_variants = materialize(
        geocoded.withColumn("facility_name_key", name_key("facility_name"))
    )

    def weighted_mean(name: str) -> Column:
        weight = F.when(F.isnotnull(name), F.col("rows"))
        return (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)

    sites = keyed_variants.groupBy(*FACILITY_KEY).agg(
        F.min(F.struct(*latest_first_order()))["facility_name"].alias("facility_name"),
        F.min("best").alias("best"),
        *map(weighted_mean, COORDINATE_COLUMNS),
    )
    valid_sites = sites.dropna().filter(
        has_text("facility_name_key") & has_text("state")
    )
    site = F.struct(*FACILITY_KEY, "facility_name", *COORDINATE_COLUMNS).alias("site")
    top_sites = valid_sites.orderBy("best").limit(limit).select(*FACILITY_KEY, site)
    return keyed_variants.join(F.broadcast(top_sites), list(FACILITY_KEY)).select(
        *RAW_FACILITY_KEY, "site"
    )


def _compute_row_id(facilities: DataFrame, top_records: DataFrame) -> Column:
    """Compute the id of each record by counting the facility rows up to and including it.

    ``top_records`` must be small, as its sort keys are collected to the driver.
    """
    year_col, report_col = map(F.col, _ROW_ORDER_COLUMNS)
    sort_keys = top_records.select(*_ROW_ORDER_COLUMNS).collect()
    if not sort_keys:
        return F.lit(None).cast("bigint")
    counts = [
        F.count_if((year_col < year) | ((year_col == year) & (report_col <= report_id)))
        for year, report_id in sort_keys
    ]
    key_id_pairs = zip(sort_keys, facilities.agg(*counts).first())
    return F.coalesce(
        *[
            F.when(report_col == report_id, row_id)
            for (_, report_id), row_id in key_id_pairs
        ]
    ).cast("bigint")
