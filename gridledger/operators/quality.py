"""Data quality checks for facility data: parse failures, validation and reconciliation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import (
    EMISSIONS,
    FACILITY_KEY,
    RAW_FACILITY_KEY,
    GJ,
    MWH,
    QUANTITY_COLUMNS,
    SCOPE_1,
    SCOPE_2,
    get_source_order_columns,
)
from gridledger.functions.numbers import (
    rounded_abs_diff,
    is_populated,
    parse_quantity,
    total,
)
from gridledger.functions.text import trim_and_lower, has_text
from gridledger.operators.cleaning import COMPANY_TOTAL_ROW, FACILITY_ROW
from gridledger.primitives.joins import lookup_join
from gridledger.primitives.salting import salted_lookup_join

GJ_PER_MWH = 3.6

# Published figures are rounded, so sums and conversions may be off by this much.
SCOPE_SUM_TOLERANCE_T = 2
ENERGY_TOLERANCE_GJ = 4
COMPANY_TOTAL_TOLERANCE_T = 1

HOURS_PER_YEAR = 8760

# Maximum plausible annual capacity factor for each weather-dependent fuel family.
CAPACITY_FACTOR_LIMITS = {"solar": 0.4, "wind": 0.65}


def parse_quantities(reports: DataFrame) -> DataFrame:
    """Parse the quantities in each raw row and count the populated values that fail to parse."""
    id_cols = get_source_order_columns(reports)
    parsed = reports.select(
        *id_cols,
        *[parse_quantity(name).alias(name) for name in QUANTITY_COLUMNS],
        sum(is_populated(name).cast("int") for name in QUANTITY_COLUMNS).alias(
            "filled"
        ),
    )
    parsed_count = sum(F.isnotnull(name).cast("int") for name in QUANTITY_COLUMNS)
    unparsed_count = (F.col("filled") - parsed_count).alias("unparsed_count")
    return parsed.select(*id_cols, *QUANTITY_COLUMNS, unparsed_count)


def unreadable_cells(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Profile the populated values that cleaning discards because their parser returns null.

    Values are grouped by ``shape``, a pattern with each run of digits replaced by 9, so that a new
    number or date format shows up as one large group.
    """
    failure_cols = [
        F.when(is_populated(name) & parser(name).isNull(), F.col(name)).alias(name)
        for name, parser in parsers.items()
    ]
    failures = (
        df.select(*failure_cols)
        .unpivot([], None, "column_name", "cell")
        .dropna(subset="cell")
    )
    return failures.groupBy(
        "column_name", F.regexp_replace("cell", r"\d+", "9").alias("shape")
    ).agg(F.count("*").alias("cell_count"), F.min("cell").alias("example"))


def find_facility_issues(facilities: DataFrame, states: DataFrame) -> DataFrame:
    """Validate cleaned facility rows, returning one row per ``issue`` with the checked values."""
    unique_key = [*FACILITY_KEY, "reporting_year_start"]
    duplicate_keys = facilities.groupBy(*unique_key).count().filter(F.col("count") > 1)
    known_states = states.select("state", F.lit(True).alias("is_known_state"))
    joined = salted_lookup_join(
        facilities, duplicate_keys, unique_key, get_source_order_columns(facilities)
    )
    joined = lookup_join(joined, known_states, ["state"])

    has_name = has_text("facility_name_key")
    checks = {
        "no_name": ~has_name,
        "no_entity": ~has_text("reporting_entity_key"),
        "unknown_state": F.isnull("is_known_state"),
        "no_quantity": F.isnull(MWH) | F.isnull(EMISSIONS),
        "negative": F.least(*QUANTITY_COLUMNS) < 0,
        "scope_sum": rounded_abs_diff(F.col(SCOPE_1) + F.col(SCOPE_2), F.col(EMISSIONS))
        > SCOPE_SUM_TOLERANCE_T,
        "energy_units": rounded_abs_diff(F.col(GJ), GJ_PER_MWH * F.col(MWH))
        > ENERGY_TOLERANCE_GJ,
        "repeated_key": has_name & F.isnotnull("count"),
    }
    issues = F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    context_cols = (
        "source_file",
        "reporting_period",
        "reporting_entity",
        *RAW_FACILITY_KEY,
    )
    return joined.select(
        *get_source_order_columns(facilities),
        F.explode(issues).alias("issue"),
        *context_cols,
        *QUANTITY_COLUMNS,
    ).dropna(subset="issue")


def reconcile_company_totals(reports: DataFrame) -> DataFrame:
    """Reconcile each company's reported total with the sum of its facility rows, per file."""
    row_type = F.col("row_type")
    emissions = F.col(EMISSIONS)
    is_total = row_type == COMPANY_TOTAL_ROW
    is_facility = row_type == FACILITY_ROW
    parsed = reports.filter(is_total | is_facility).withColumns(
        {
            "reporting_entity_key": trim_and_lower("reporting_entity"),
            EMISSIONS: parse_quantity(EMISSIONS),
        }
    )
    company_totals = parsed.groupBy("source_file", "reporting_entity_key").agg(
        F.min_by(emissions, F.when(is_total, F.col("report_id"))).alias(
            "stated_emissions"
        ),
        F.count_if(is_facility).alias("facility_rows"),
        total(F.when(is_facility, emissions)).alias("facility_emissions"),
        F.bool_or(is_total).alias("states_total"),
    )
    difference = rounded_abs_diff(
        F.col("stated_emissions"), F.col("facility_emissions")
    )
    return (
        company_totals.filter(F.col("states_total") & has_text("reporting_entity_key"))
        .withColumn("agrees", difference <= COMPANY_TOTAL_TOLERANCE_T)
        .drop("states_total")
    )


def check_link_capacity(links: DataFrame) -> DataFrame:
    """Check that each confirmed link's reported output is plausible for the station's capacity.

    A failure usually means a link to another station with the same name, or to one stage of a site.
    """
    capacity = F.col("matched_installed_capacity_mw")
    capacity_factor = F.col("capacity_factor")
    verdict = F.when(capacity_factor.isNull(), "unknown").when(
        capacity_factor > 1, "impossible"
    )
    for family, limit in CAPACITY_FACTOR_LIMITS.items():
        exceeds_limit = (F.col("primary_fuel_family") == family) & (
            capacity_factor > limit
        )
        verdict = verdict.when(exceeds_limit, "doubtful")
    return (
        links.filter("facility_match_found")
        .select(
            *get_source_order_columns(links),
            "facility_name",
            "state",
            "primary_fuel_family",
            "facility_match_method",
            "matched_accreditation_code",
            F.when(capacity > 0, F.col(MWH) / (capacity * HOURS_PER_YEAR)).alias(
                "capacity_factor"
            ),
        )
        .withColumn("verdict", verdict.otherwise("plausible"))
    )
