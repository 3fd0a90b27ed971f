"""Name-based record linkage between facility-years and registered power stations.

Three tiers compare progressively looser name keys within a state. The first tier with a match
supplies the candidate, which is then confirmed or rejected by fuel and start year. A rejected
candidate is retained for manual review, with no fallback to another candidate.

Both sides are deduplicated to one row per key before the join, so a name shared by thousands of
stations and facilities does not cause join fan-out.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.columns import get_source_order_columns
from gridledger.functions.names import name_keys
from gridledger.functions.text import has_text
from gridledger.primitives.grouping import first_per_key
from gridledger.primitives.joins import lookup_join
from gridledger.primitives.ordering import top_rows
from gridledger.primitives.salting import salted_lookup_join, count_rows_per_key
from gridledger.storage.scratch import materialize
from gridledger.vocabulary import RENEWABLE_FAMILIES


class MatchTier(NamedTuple):
    """A rule for matching facility names to station names."""

    name: str
    method: str
    key_suffix: str
    needs_same_fuel: bool


MATCH_TIERS = (
    MatchTier("exact", "exact_name_state", "key", needs_same_fuel=False),
    MatchTier("canonical", "canonical_name_state", "canonical", needs_same_fuel=False),
    MatchTier("core", "core_name_state_fuel", "core", needs_same_fuel=True),
)
UNMATCHED_METHOD = "unmatched"

MATCHED = "matched"
FUEL_MISMATCH = "rejected_fuel_family_mismatch"
FUTURE_ACCREDITATION = "rejected_future_accreditation"
UNMATCHED = "unmatched_eligible"
OUT_OF_SCOPE = "outside_cer_scope_nonrenewable"
MATCH_STATUSES = (MATCHED, FUEL_MISMATCH, FUTURE_ACCREDITATION, UNMATCHED, OUT_OF_SCOPE)

METHOD_COLUMN = "facility_match_method"
STATUS_COLUMN = "facility_match_status"
OUTCOME_COLUMNS = (
    METHOD_COLUMN,
    STATUS_COLUMN,
    "facility_match_found",
    "matched_is_renewable_power_station",
)

# Maps each station attribute on a link to its source column in the station table.
LINK_FIELDS = {
    "power_station_name": "power_station_name",
    "accreditation_code": "accreditation_code",
    "installed_capacity_mw": "installed_capacity",
    "postcode": "postcode",
    "fuel_source": "fuel_source_s",
    "accreditation_start_date": "accreditation_start_date",
    "accreditation_start_year": "accreditation_start_year",
    "suspension_status": "suspension_status",
    "baseline_mwh": "baseline_mwh",
    "fuel_family": "fuel_family",
}
CANDIDATE_COLUMNS = tuple(f"candidate_{field}" for field in LINK_FIELDS)
MATCHED_COLUMNS = tuple(f"matched_{field}" for field in LINK_FIELDS)

# The most selective column comes first, because Spark sorts fastest on the leading column.
INDEX_KEY = ("match_key", "state", "tier", "key_fuel_family")

# The columns that determine the candidate, and the facility columns required for linking.
FACILITY_MATCH_KEY = ("facility_name", "state", "primary_fuel_family")
LINK_INPUT_COLUMNS = (*FACILITY_MATCH_KEY, "reporting_year_end")


def is_eligible() -> Column:
    """Return whether a facility row's fuel family is covered by the register."""
    return F.col("primary_fuel_family").isin(*RENEWABLE_FAMILIES)


def is_unsuspended() -> Column:
    """Return whether a station is explicitly marked as unsuspended."""
    return F.lower("suspension_status").eqNullSafe("unsuspended")


def _explode_index_keys(
    df: DataFrame, name_col: str, fuel_family_col: str
) -> DataFrame:
    """Explode each row into one row per tier for which it has a non-empty match key."""
    tier_keys = [
        F.struct(
            F.lit(tier.method).alias("tier"),
            F.col(f"{name_col}_{tier.key_suffix}").alias("match_key"),
            (F.col(fuel_family_col) if tier.needs_same_fuel else F.lit("any")).alias(
                "key_fuel_family"
            ),
        )
        for tier in MATCH_TIERS
    ]
    return df.select("*", F.inline(F.array(*tier_keys))).filter(has_text("match_key"))


def build_station_keys(stations: DataFrame) -> DataFrame:
    """Explode each cleaned station into one row per index key."""
    return _explode_index_keys(stations, "power_station_name", "fuel_family")


def build_facility_keys(facilities: DataFrame) -> DataFrame:
    """Build the index keys for each distinct eligible facility name."""
    return _build_name_keys(facilities.select(*FACILITY_MATCH_KEY).distinct())


def _build_name_keys(names: DataFrame) -> DataFrame:
    with_keys = names.filter(is_eligible()).select(
        *FACILITY_MATCH_KEY, *name_keys("facility_name")
    )
    return _explode_index_keys(
        with_keys, "facility_name", "primary_fuel_family"
    ).select("facility_name", "primary_fuel_family", *INDEX_KEY)


def station_index(stations: DataFrame, only_for: DataFrame | None = None) -> DataFrame:
    """Select the top-ranked station for each tier and key, as ``candidate_`` columns.

    Unsuspended stations rank first, then by descending capacity, name and source order. If
    ``only_for`` is given, the index is restricted to the lookup keys of those facility rows.
    """
    station_keys = build_station_keys(stations)
    if only_for is not None:
        station_keys = lookup_join(
            station_keys,
            build_facility_keys(only_for).select(*INDEX_KEY),
            INDEX_KEY,
            "semi",
        )
    order_cols = get_source_order_columns(stations)
    fields = {name: name for name in order_cols} | LINK_FIELDS
    capacity = F.col("installed_capacity")
    top_stations = first_per_key(
        station_keys.select(*INDEX_KEY, *fields.values()),
        INDEX_KEY,
        [
            ~is_unsuspended(),
            capacity.isNull(),
            -capacity,
            "power_station_name",
            *order_cols,
        ],
        F.count("*").alias("station_count"),
    )
    candidate_cols = [
        F.col(source).alias(f"candidate_{field}") for field, source in fields.items()
    ]
    return top_stations.select(
        "tier",
        "state",
        "match_key",
        "key_fuel_family",
        "station_count",
        *candidate_cols,
    )


def compare_tier_candidates(facilities: DataFrame, index: DataFrame) -> DataFrame:
    """Return every tier's candidate for each eligible row, and flag rows where they disagree."""
    tier_cols = [f"{tier.name}_register_id" for tier in MATCH_TIERS]
    station_id = F.col("candidate_register_id")
    tier_aggs = [
        F.max(F.when(F.col("tier") == tier.method, station_id)).alias(name)
        for tier, name in zip(MATCH_TIERS, tier_cols)
    ]
    matches = lookup_join(build_facility_keys(facilities), index, INDEX_KEY, "inner")
    candidates = matches.groupBy(*FACILITY_MATCH_KEY).agg(*tier_aggs)
    tiers_disagree = F.coalesce(
        F.least(*tier_cols) != F.greatest(*tier_cols), F.lit(False)
    )
    id_cols = get_source_order_columns(facilities)
    return salted_lookup_join(
        facilities.filter(is_eligible()), candidates, FACILITY_MATCH_KEY, id_cols
    ).select(*id_cols, *tier_cols, tiers_disagree.alias("tiers_disagree"))


def link_facilities(
    facilities: DataFrame,
    index: DataFrame,
    enrich_names: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the candidate station, confirmed station and match outcome to each facility row.

    ``index`` comes from :func:`station_index`. Each row is returned exactly once. Materialized name
    counts provide both the lookup keys and the skewed keys, so the input is scanned twice in total.
    ``enrich_names`` adds columns to the distinct names, which are attached in the same join.
    """
    name_counts = materialize(
        count_rows_per_key(facilities.select(*FACILITY_MATCH_KEY))
    )
    # Cleaned keys are never null, and a plain equi-join reuses the index's existing partitioning.
    matches = _build_name_keys(name_counts).join(
        index.drop("station_count"), list(INDEX_KEY)
    )
    tier_rank = F.array_position(
        F.lit([tier.method for tier in MATCH_TIERS]), F.col("tier")
    )
    candidates = first_per_key(
        matches.drop("match_key", "key_fuel_family"), FACILITY_MATCH_KEY, [tier_rank]
    )
    if enrich_names:
        enriched = enrich_names(name_counts.select(*FACILITY_MATCH_KEY))
        candidates = enriched.join(candidates, list(FACILITY_MATCH_KEY), "left")

    method = F.when(~is_eligible(), OUT_OF_SCOPE).otherwise(
        F.coalesce("tier", F.lit(UNMATCHED_METHOD))
    )
    is_future_accreditation = F.col("candidate_accreditation_start_year") > F.col(
        "reporting_year_end"
    )
    status = (
        F.when(~is_eligible(), OUT_OF_SCOPE)
        .when(F.isnull("tier"), UNMATCHED)
        .when(
            F.col("candidate_fuel_family") != F.col("primary_fuel_family"),
            FUEL_MISMATCH,
        )
        .when(is_future_accreditation, FUTURE_ACCREDITATION)
        .otherwise(MATCHED)
    )
    id_cols = get_source_order_columns(facilities)
    with_candidates = salted_lookup_join(
        facilities, candidates, FACILITY_MATCH_KEY, id_cols, census=name_counts
    )
    is_matched = F.col(STATUS_COLUMN) == MATCHED
    return with_candidates.withColumns(
        {METHOD_COLUMN: method, STATUS_COLUMN: status}
    ).select(
        *[name for name in with_candidates.columns if name != "tier"],
        *[
            F.when(is_matched, F.col(source)).alias(name)
            for source, name in zip(CANDIDATE_COLUMNS, MATCHED_COLUMNS)
        ],
        METHOD_COLUMN,
        STATUS_COLUMN,
        is_matched.alias("facility_match_found"),
        is_matched.alias("matched_is_renewable_power_station"),
    )


def build_review_queue(links: DataFrame) -> DataFrame:
    """Return rows whose candidate was rejected, with the columns needed for manual review."""
    return links.filter(
        F.col(STATUS_COLUMN).isin(FUEL_MISMATCH, FUTURE_ACCREDITATION)
    ).select(
        *get_source_order_columns(links),
        "facility_name",
        "state",
        "reporting_year_end",
        "primary_fuel_family",
        METHOD_COLUMN,
        STATUS_COLUMN,
        "candidate_power_station_name",
        "candidate_accreditation_code",
        "candidate_fuel_source",
        "candidate_fuel_family",
        "candidate_accreditation_start_year",
    )


def get_confirmed_links(links: DataFrame) -> DataFrame:
    """Return rows whose candidate was accepted, with the matched station's attributes."""
    return links.filter(F.col(STATUS_COLUMN) == MATCHED).select(
        *get_source_order_columns(links),
        *LINK_INPUT_COLUMNS,
        METHOD_COLUMN,
        *MATCHED_COLUMNS,
    )


def count_by_status(links: DataFrame) -> DataFrame:
    """Count rows per match status, ranked by descending frequency."""
    counts = links.groupBy(STATUS_COLUMN).agg(F.count("*").alias("row_count"))
    ranked = top_rows(counts, [F.desc("row_count"), STATUS_COLUMN], len(MATCH_STATUSES))
    return ranked.select(
        STATUS_COLUMN, "row_count", F.col("list_position").alias("frequency_rank")
    )


def sample_for_review(
    links: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``per_stratum`` eligible rows per method and status.

    Rows are ranked by a hash of their ID, so the sample is deterministic and independent of row
    order, and each partition shuffles only its top rows per stratum. ``sample_weight`` scales
    sample results up to the whole stratum.
    """
    id_cols = get_source_order_columns(links)
    stratum_cols = [METHOD_COLUMN, STATUS_COLUMN]
    eligible = links.filter(F.col(STATUS_COLUMN) != OUT_OF_SCOPE).select(
        *id_cols, *stratum_cols
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), *id_cols), *id_cols
    )
    sampled = eligible.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= per_stratum
    )
    stratum_sizes = eligible.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_cols).select(
        *id_cols, *stratum_cols, "stratum_rows", weight.alias("sample_weight")
    )
