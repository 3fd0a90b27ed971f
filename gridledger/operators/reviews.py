"""Manual review verdicts on facility-station pairs: match precision and link overrides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import FACILITY_KEY, get_source_order_columns
from gridledger.functions.fuels import fuel_family
from gridledger.functions.names import name_key
from gridledger.functions.text import has_text, state_code
from gridledger.operators.matching import METHOD_COLUMN, STATUS_COLUMN, is_eligible
from gridledger.primitives.grouping import last_per_key
from gridledger.primitives.joins import lookup_join
from gridledger.primitives.salting import salted_lookup_join
from gridledger.primitives.tasks import filter_without_pushdown
from gridledger.storage.scratch import materialize

_CODE = "accreditation_code"
_MATCHED_CODE = "matched_accreditation_code"

# Sites with different fuels often share a name, so verdicts are scoped to a fuel family.
_SITE_KEY = (*FACILITY_KEY, "primary_fuel_family")
_PAIR_KEY = (*_SITE_KEY, _CODE)
_REVIEW_ORDER = ("reviewed_at", "review_id")

# Z-score for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict per name, state, fuel family and station code."""
    verdicts = reviews.dropna(subset="same_site").select(
        name_key("facility_name").alias("facility_name_key"),
        state_code("facility_state").alias("state"),
        fuel_family("primary_fuel").alias("primary_fuel_family"),
        _CODE,
        "same_site",
        *_REVIEW_ORDER,
    )
    latest = last_per_key(verdicts, _PAIR_KEY, _REVIEW_ORDER)
    return filter_without_pushdown(
        latest, has_text("facility_name_key") & has_text(_CODE)
    )


def compute_tier_precision(links: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the share of reviewed candidates that are true matches, per method and status.

    Each pair is counted once across all years. A high share among rejected candidates means that
    the rejection rule produces false negatives.
    """
    code = F.col("candidate_accreditation_code")
    candidates = links.filter(has_text(code)).select(
        METHOD_COLUMN, STATUS_COLUMN, *_SITE_KEY, code.alias(_CODE)
    )
    reviewed_count = F.count("same_site")
    same_site_count = F.count_if("same_site")
    lower_bound, upper_bound = _wilson_interval(same_site_count, reviewed_count)
    return (
        lookup_join(candidates.distinct(), verdicts, _PAIR_KEY)
        .groupBy(METHOD_COLUMN, STATUS_COLUMN)
        .agg(
            F.count("*").alias("pair_count"),
            reviewed_count.alias("reviewed_pairs"),
            F.try_divide(same_site_count, reviewed_count).alias("same_site_share"),
            lower_bound.alias("share_at_least"),
            upper_bound.alias("share_at_most"),
        )
    )


def _wilson_interval(successes: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval, which suits small samples and is null for zero trials."""
    centre = successes + _Z_SCORE_95**2 / 2
    margin = _Z_SCORE_95 * F.sqrt(
        F.try_divide(successes, trials) * (trials - successes) + _Z_SCORE_95**2 / 4
    )
    return (centre - margin) / (trials + _Z_SCORE_95**2), (centre + margin) / (
        trials + _Z_SCORE_95**2
    )


def apply_verdicts(
    links: DataFrame, verdicts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Resolve each eligible row's final station after review, and record the ``decision``.

    An automatic link is kept unless a verdict rejects it. Rows left unlinked fall back to the most
    recently approved station for their name and fuel, from that station's accreditation year onward.
    """
    id_cols = get_source_order_columns(links)
    join_key = [*_SITE_KEY, _MATCHED_CODE]
    year = F.col("reporting_year_end")
    is_linked = F.col("facility_match_found")
    eligible = materialize(
        links.filter(is_eligible()).select(
            *id_cols, *join_key, year, STATUS_COLUMN, is_linked
        )
    )

    link_verdicts = verdicts.select(*_PAIR_KEY, "same_site").withColumnRenamed(
        _CODE, _MATCHED_CODE
    )
    verdict_lookup = lookup_join(
        eligible.select(*join_key).distinct(), link_verdicts, join_key
    )
    verdict_lookup = lookup_join(
        verdict_lookup, _get_latest_approved_stations(verdicts, stations), _SITE_KEY
    )

    keep_link = is_linked & F.coalesce("same_site", F.lit(True))
    approved_code = F.when(
        F.coalesce("approved_since", year) <= year, F.col("approved_code")
    )
    decision = (
        F.when(
            keep_link, F.when(F.col("same_site"), "confirmed").otherwise("automatic")
        )
        .when(
            is_linked, F.when(approved_code.isNull(), "removed").otherwise("replaced")
        )
        .otherwise(F.when(approved_code.isNull(), "unlinked").otherwise("added"))
    )
    return salted_lookup_join(eligible, verdict_lookup, join_key, id_cols).select(
        *id_cols,
        STATUS_COLUMN,
        _MATCHED_CODE,
        decision.alias("decision"),
        F.when(keep_link, F.col(_MATCHED_CODE))
        .otherwise(approved_code)
        .alias("final_accreditation_code"),
    )


def _get_latest_approved_stations(
    verdicts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each facility's most recently approved station among those in the register."""
    registered = stations.groupBy(_CODE).agg(
        F.min("accreditation_start_year").alias("approved_since")
    )
    approvals = lookup_join(verdicts.filter("same_site"), registered, [_CODE], "inner")
    latest = last_per_key(approvals, _SITE_KEY, _REVIEW_ORDER)
    return latest.select(
        *_SITE_KEY, F.col(_CODE).alias("approved_code"), "approved_since"
    )
