"""Entity resolution for physical sites across renames, ownership changes and shared names.

The rows that one owner reports under one name form a *stint*. Stints are grouped into blocks by
blocking keys such as core name, confirmed station or location, and each block is scored as a whole
on fuel, output and location similarity. The largest penalty applies when its stints report
different outputs for the same year, since a site has only one output per year. This prevents sites
with a generic name such as ``Rooftop Solar`` from being merged. Accepted blocks are merged into
sites using connected components.

Blocks are scored from aggregates, which avoids pairwise comparison of stints.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.columns import FACILITY_KEY, MWH, COORDINATE_COLUMNS
from gridledger.functions.geometry import great_circle_km
from gridledger.functions.text import empty_as_null
from gridledger.primitives.components import label_components
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.salting import (
    find_hot_keys,
    salted_lookup_join,
    count_rows_per_key,
)
from gridledger.storage.scratch import materialize
from gridledger.vocabulary import UNKNOWN_FUEL


class MatchRule(NamedTuple):
    """Blocking columns whose shared values suggest the same site, and the match's base score."""

    columns: tuple[str, ...]
    weight: float


_NAME = "facility_name_key"
_CORE = "facility_name_core"
_OWNER = "reporting_entity_key"
_YEAR = "reporting_year_end"
_STATION = "matched_accreditation_code"
_FACILITY_OWNER_KEY = (*FACILITY_KEY, _OWNER)
_ROW_ID = ("report_id",)

MATCH_RULES = {
    "same name": MatchRule(("state", _CORE), 3.0),
    "same owner and name, in whatever state": MatchRule((_OWNER, _NAME), 2.0),
    "same owner and core name": MatchRule(("state", _OWNER, _CORE), 3.0),
    "same name but for a stage or number": MatchRule(("state", "stem"), 1.5),
    "same confirmed station": MatchRule((_STATION, _CORE), 2.5),
    "same point": MatchRule(COORDINATE_COLUMNS, 1.0),
}

# Applies to stints that report identical output for the same year.
JOINT_LISTING_RULE = MatchRule(FACILITY_KEY, 2.0)

# These rules apply only when one stint ends and another begins in the following year.
TRANSITION_MATCH_RULES = {
    "name passed to a new owner": MatchRule(FACILITY_KEY, 0.0),
    "renamed by its owner": MatchRule(("state", _OWNER, "family"), -1.0),
}

MIN_MATCH_SCORE = 2.0
_SAME_FUEL, _OTHER_FUEL = 1.0, -1.5
_FAR_APART, _FAR_KM = -1.5, 25
_YEAR_CONFLICT_PENALTY = -2.5

# Scores by maximum ratio between the stints' median outputs, and the penalty for exceeding all.
_OUTPUT_RATIO_SCORES = {1.5: 2.0, 3: 1.0, 8: 0.0}
_OUTPUT_MISMATCH_PENALTY = -1.5

# Same-name sites are distinguished by output in 1% log-scale buckets. 70 buckets span about 2x.
_OUTPUT_BUCKET_RATIO = 1.01
_MISMATCH_BUCKET_DISTANCE = 70

_STAGE_SUFFIX_PATTERN = r"(?: (?:stage|unit|no|extension|\d+))++\z"


def resolve_sites(located_links: DataFrame) -> DataFrame:
    """Assign each linked and geocoded facility row to a site, and add the site's attributes.

    A site uses its lowest ``report_id`` as its id and its latest facility name as its name.
    Unreliable coordinates should be null in the input.
    """
    rows = _assign_stint_ids(_prepare_observations(located_links))
    stints = materialize(
        union_by_name(map(_aggregate_stints, _split_skewed_stints(rows)))
    )
    stints = label_components(stints, "stint", _build_accepted_links(stints), "site_id")

    sites = stints.groupBy("site_id").agg(
        F.max("latest")["facility_name"].alias("site_name"),
        F.min("begins").alias("first_year"),
        (F.max("ends") - 1).alias("last_year"),
        F.count_distinct(_NAME).alias("name_count"),
        F.count_distinct(_OWNER).alias("owner_count"),
    )
    site_lookup = lookup_join(stints.select("stint", "site_id"), sites, ["site_id"])
    reports = rows.select("report_id", "facility_name", "state", _YEAR, "stint")
    return salted_lookup_join(reports, site_lookup, ["stint"], _ROW_ID).drop("stint")


def _prepare_observations(located_links: DataFrame) -> DataFrame:
    fuel_family = F.col("primary_fuel_family")
    rows = located_links.select(
        "report_id",
        "source_file",
        "facility_name",
        *_FACILITY_OWNER_KEY,
        _CORE,
        _YEAR,
        _STATION,
        *COORDINATE_COLUMNS,
        F.when(fuel_family != UNKNOWN_FUEL, F.xxhash64(fuel_family)).alias("family"),
        F.when(F.col(MWH) > 0, F.col(MWH)).alias("mwh"),
    )
    return materialize(empty_as_null(rows), compact=True)


def _assign_stint_ids(rows: DataFrame) -> DataFrame:
    """Add a ``stint`` id to each row, equal to the lowest ``report_id`` in its stint.

    Distinct sites with the same owner and name get separate stints. A row with no name or no owner
    forms a single-row stint.
    """
    stint_key = [*_FACILITY_OWNER_KEY, "namesake", "rival", "alone"]
    output_key = [*_FACILITY_OWNER_KEY, _YEAR, "source_file", "family", "mwh"]
    conflicting_outputs = _find_conflicting_figures(
        rows.dropna(subset=[_NAME, _OWNER, "mwh"]).select(*output_key)
    )
    keyed_rows = salted_lookup_join(
        rows, materialize(_namesakes(conflicting_outputs)), output_key, _ROW_ID
    ).withColumn(
        "alone", F.when(F.isnull(_NAME) | F.isnull(_OWNER), F.col("report_id"))
    )
    stint_ids = keyed_rows.groupBy(*stint_key).agg(F.min("report_id").alias("stint"))
    with_stint_ids = salted_lookup_join(
        keyed_rows, stint_ids, stint_key, _ROW_ID
    ).select(*rows.columns, "stint")
    return materialize(with_stint_ids, compact=True)


def _find_conflicting_figures(figures: DataFrame) -> DataFrame:
    """Return the distinct rows of facility-owner keys with conflicting output or fuel in any year.

    Only these keys can cover multiple same-name sites. Hash collisions are harmless, as they only
    let extra rows through the filter.
    """
    hashed = figures.withColumn("holding", F.xxhash64(*_FACILITY_OWNER_KEY))
    fuel_family = F.coalesce("family", F.lit(0))
    has_conflict = (F.min("mwh") != F.max("mwh")) | (
        F.min(fuel_family) != F.max(fuel_family)
    )
    yearly_flags = hashed.groupBy("holding", _YEAR).agg(has_conflict.alias("differ"))
    conflicting_keys = materialize(
        yearly_flags.filter("differ").select("holding").distinct()
    )
    return materialize(
        lookup_join(hashed, conflicting_keys, ["holding"], "semi")
        .drop("holding")
        .distinct()
    )


def _namesakes(figures: DataFrame) -> DataFrame:
    """Disambiguate multiple sites that one owner reports under the same name.

    The reference sites (``roster``) come from the year with the second-most distinct pairs of fuel
    and output bucket (``levels``), so that a single revision cannot add a site. Each row is
    assigned to a reference site, stored in ``namesake``. Different outputs assigned to the same
    site in one year cannot all belong to it, so all but the closest get a rank in ``rival``.
    With only one reference site, this ranking is per file, since another file may be a revision.
    """
    output_bucket = F.floor(F.log(_OUTPUT_BUCKET_RATIO, "mwh")).alias("step")
    figures = figures.withColumn("level", F.struct("family", output_bucket))
    yearly_levels = figures.groupBy(*_FACILITY_OWNER_KEY, _YEAR).agg(
        F.sort_array(F.collect_set("level")).alias("levels")
    )
    years_by_level_count = F.sort_array(
        F.collect_list(F.struct(F.size("levels"), _YEAR, "levels")), False
    )
    reference_sites = yearly_levels.groupBy(*_FACILITY_OWNER_KEY).agg(
        F.get(years_by_level_count, 1)["levels"].alias("roster")
    )
    levels = lookup_join(
        yearly_levels, reference_sites, _FACILITY_OWNER_KEY
    ).withColumn("in_step", _matches_reference_sites())
    site_assignments = levels.select(
        "*", F.posexplode("levels").alias("place", "level")
    ).select(
        *_FACILITY_OWNER_KEY,
        _YEAR,
        "level",
        F.when(F.col("in_step"), F.get("roster", "place"))
        .otherwise(_nearest_site())
        .alias("site"),
        (F.array_size("roster") > 1).eqNullSafe(True).alias("is_plural"),
    )

    has_multiple_sites = F.col("is_plural")
    site_year_window = Window.partitionBy(
        *_FACILITY_OWNER_KEY,
        _YEAR,
        "site",
        F.when(~has_multiple_sites, F.col("source_file")),
    )
    rank = F.dense_rank().over(
        site_year_window.orderBy(F.abs(output_bucket - F.col("site.step")), "mwh")
    )
    ranked = lookup_join(
        figures, site_assignments, [*_FACILITY_OWNER_KEY, _YEAR, "level"]
    ).select(
        *figures.drop("level").columns,
        F.when(has_multiple_sites, F.col("site")).alias("namesake"),
        F.nullif(rank, F.lit(1)).alias("rival"),
    )
    return ranked.dropna(how="all", subset=["namesake", "rival"])


def _matches_reference_sites() -> Column:
    """Check if a year's levels match the reference sites element-wise, in fuel and output order."""

    def is_match(level: Column, site: Column) -> Column:
        same_fuel = level["family"].eqNullSafe(site["family"])
        return same_fuel & (
            F.abs(level["step"] - site["step"]) <= _MISMATCH_BUCKET_DISTANCE
        )

    return F.forall(F.zip_with("levels", "roster", is_match), lambda matched: matched)


def _nearest_site() -> Column:
    """Return the nearest reference site by output bucket, with a penalty for a fuel mismatch."""

    def with_distance(site: Column) -> Column:
        fuel_penalty = F.when(
            site["family"] != F.col("level.family"), 2 * _MISMATCH_BUCKET_DISTANCE
        ).otherwise(0)
        return F.struct(
            F.abs(site["step"] - F.col("level.step")) + fuel_penalty, site.alias("site")
        )

    return F.array_min(F.transform("roster", with_distance))["site"]


def _split_skewed_stints(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-skewed stints and the rows of skewed stints, in that order.

    Non-skewed rows are repartitioned by stint so that all their aggregations share one shuffle.
    Skewed stints are too large for this and keep their existing partitioning.
    """
    hot_keys = F.broadcast(
        materialize(find_hot_keys(count_rows_per_key(rows.select("stint")), "parts"))
    )
    non_skewed = lookup_join(rows, hot_keys, ["stint"], "anti").repartition("stint")
    return non_skewed, lookup_join(rows, hot_keys, ["stint"], "semi")


def _aggregate_stints(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per stint, with representative attributes and yearly output ranges."""
    yearly_stats = rows.groupBy("stint", *_FACILITY_OWNER_KEY, _YEAR).agg(
        F.max(F.struct(_YEAR, "report_id", "facility_name", _CORE)).alias("latest"),
        F.max(F.struct(*COORDINATE_COLUMNS)).alias("point"),
        F.max(_STATION).alias(_STATION),
        F.max("family").alias("family"),
        F.min("mwh").alias("least_mwh"),
        F.max("mwh").alias("most_mwh"),
    )
    stints = yearly_stats.groupBy("stint", *_FACILITY_OWNER_KEY).agg(
        *[F.max(name).alias(name) for name in ("latest", "point", _STATION)],
        F.mode("family", deterministic=True).alias("family"),
        F.median(F.log("most_mwh")).alias("log_output"),
        F.min(_YEAR).alias("begins"),
        (F.max(_YEAR) + 1).alias("ends"),
        F.collect_list(F.struct(_YEAR, "least_mwh", "most_mwh")).alias("years"),
    )
    name_stem = F.regexp_replace(f"latest.{_CORE}", _STAGE_SUFFIX_PATTERN, "")
    return stints.select(
        "*", "point.*", f"latest.{_CORE}", name_stem.alias("stem")
    ).drop("point")


def _blocking_key(name: str, rule: MatchRule, *extra_keys: Column) -> Column:
    """Return a struct of the rule's hashed blocking key and weight, or null if any part is null."""
    key_parts = [*map(F.col, rule.columns), *extra_keys]
    is_complete = reduce(and_, map(F.isnotnull, key_parts))
    block_id = F.xxhash64(F.lit(name), *key_parts).alias("group")
    return F.when(is_complete, F.struct(block_id, F.lit(rule.weight).alias("weight")))


def _memberships(stints: DataFrame) -> DataFrame:
    """Explode each stint into one row per block (``group``). Joint listings set ``only_year``."""
    static_keys = [_blocking_key(name, rule) for name, rule in MATCH_RULES.items()]
    transition_keys = [
        _blocking_key(name, rule, F.col(boundary))
        for name, rule in TRANSITION_MATCH_RULES.items()
        for boundary in ("begins", "ends")
    ]
    stint_memberships = stints.select(
        "*", F.inline(F.array(*static_keys, *transition_keys))
    )

    year = F.col("year")
    joint_listing_key = _blocking_key(
        "joint listing", JOINT_LISTING_RULE, year[_YEAR], year["most_mwh"]
    )
    yearly_memberships = stints.withColumn("year", F.explode("years")).select(
        *stints.columns,
        year[_YEAR].alias("only_year"),
        F.inline(F.array(joint_listing_key)),
    )
    return union_by_name([stint_memberships, yearly_memberships]).dropna(subset="group")


def _build_accepted_links(stints: DataFrame) -> DataFrame:
    """Link each stint to the lowest stint id in its block, for blocks that meet the threshold."""
    memberships = _memberships(stints)
    range_columns = ("stint", "family", "log_output", *COORDINATE_COLUMNS)
    block_ranges = memberships.groupBy("group", "weight").agg(
        *[F.min(name).alias(f"min_{name}") for name in range_columns],
        *[F.max(name).alias(f"max_{name}") for name in range_columns],
    )
    scored_blocks = block_ranges.filter(
        F.col("min_stint") < F.col("max_stint")
    ).withColumn("score", _match_score())
    candidate_blocks = scored_blocks.filter(F.col("score") >= MIN_MATCH_SCORE).select(
        "group", "min_stint", "score"
    )
    block_members = memberships.select("group", "stint", "only_year")
    candidate_links = materialize(
        lookup_join(block_members, candidate_blocks, ["group"], "inner")
    )

    has_conflict = F.max("least_mwh") > F.min("most_mwh")
    accepted_blocks = (
        candidate_links.join(stints.select("stint", "years"), "stint")
        .select("group", "score", "only_year", F.inline("years"))
        .filter(F.isnull("only_year") | (F.col("only_year") == F.col(_YEAR)))
        .groupBy("group", "score", _YEAR)
        .agg(
            F.when(has_conflict, _YEAR_CONFLICT_PENALTY).otherwise(0.0).alias("penalty")
        )
        .groupBy("group", "score")
        .agg(F.sum("penalty").alias("penalty"))
        .filter(F.col("score") + F.col("penalty") >= MIN_MATCH_SCORE)
    )
    links = lookup_join(
        candidate_links, accepted_blocks.select("group"), ["group"], "semi"
    )
    return links.select("stint", "min_stint")


def _match_score() -> Column:
    """Sum a block's rule weight and its fuel, output and location scores. Nulls score zero."""
    same_fuel = F.col("min_family") == F.col("max_family")
    fuel_score = (
        F.when(same_fuel, _SAME_FUEL).when(~same_fuel, _OTHER_FUEL).otherwise(0.0)
    )

    log_output_range = F.col("max_log_output") - F.col("min_log_output")
    output_score = F.when(log_output_range.isNull(), 0.0)
    for max_ratio, score in _OUTPUT_RATIO_SCORES.items():
        output_score = output_score.when(log_output_range <= math.log(max_ratio), score)

    bounding_box = [
        F.col(f"{bound}_{name}")
        for bound in ("min", "max")
        for name in COORDINATE_COLUMNS
    ]
    location_score = F.when(
        great_circle_km(*bounding_box) > _FAR_KM, _FAR_APART
    ).otherwise(0.0)
    return (
        F.col("weight")
        + fuel_score
        + output_score.otherwise(_OUTPUT_MISMATCH_PENALTY)
        + location_score
    )
