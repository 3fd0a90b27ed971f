"""Incremental loads for the station register and the facility links derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.columns import RAW_FACILITY_KEY, RAW_STATION_COLUMNS
from gridledger.operators import matching, register_changes
from gridledger.operators.cleaning import clean_stations
from gridledger.operators.register_changes import CODE_COLUMN
from gridledger.primitives.concurrency import run_concurrently
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.salting import salted_lookup_join
from gridledger.storage.scratch import materialize
from gridledger.storage.workspace import Workspace

REGISTER_TABLE = "station_register"
REJECTED_LINES_TABLE = "rejected_register_lines"
REJECTED_UPDATES_TABLE = "rejected_station_updates"
LINKS_TABLE = "facility_links"
CHANGED_LINKS_TABLE = "changed_links"

_LINK_INPUT_COLUMNS = ("report_id", *matching.LINK_INPUT_COLUMNS)
_LINK_COLUMNS = (
    *_LINK_INPUT_COLUMNS,
    *matching.CANDIDATE_COLUMNS,
    *matching.MATCHED_COLUMNS,
    *matching.OUTCOME_COLUMNS,
)

# A link is reported as changed if any of these columns differ.
_COMPARED_COLUMNS = {
    "method": matching.METHOD_COLUMN,
    "status": matching.STATUS_COLUMN,
    "accreditation_code": "matched_accreditation_code",
}


def store_register(workspace: Workspace, register: DataFrame) -> None:
    """Initialize the register table from a full snapshot, quarantining lines without a code."""
    base_register = register_changes.build_base_register(register)
    run_concurrently(
        workspace.spark,
        lambda: workspace.versioned_table(REGISTER_TABLE, CODE_COLUMN).commit(
            base_register
        ),
        lambda: workspace.table(REJECTED_LINES_TABLE).replace(
            register_changes.get_lines_without_code(register)
        ),
    )


def merge_register_updates(workspace: Workspace, updates: DataFrame) -> DataFrame:
    """Merge inserts, updates and withdrawals into the affected buckets. Return active stations."""
    table = workspace.versioned_table(REGISTER_TABLE, CODE_COLUMN)
    buckets = table.buckets_of(updates.dropna(subset=CODE_COLUMN))
    rejected_updates = register_changes.get_lines_without_code(updates).distinct()
    merged, _ = run_concurrently(
        workspace.spark,
        lambda: table.commit(
            register_changes.apply_updates(table.read(buckets), updates), buckets
        ),
        lambda: workspace.table(REJECTED_UPDATES_TABLE).append_new(
            rejected_updates, ["update_id"]
        ),
    )
    return register_changes.get_active_stations(merged)


def store_links(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Write facility links along with the input columns needed to rematch them."""
    return workspace.versioned_table(LINKS_TABLE, *RAW_FACILITY_KEY).commit(
        links.select(*_LINK_COLUMNS)
    )


def rematch(workspace: Workspace, register: DataFrame, updates: DataFrame) -> DataFrame:
    """Incrementally refresh the stored links after register updates and return the changed links.

    An update can only affect facilities that share an index key with some version of its
    station. Only those facilities are rematched, against an index restricted to their keys, and
    only their buckets are rewritten.
    """
    table = workspace.versioned_table(LINKS_TABLE, *RAW_FACILITY_KEY)
    valid_updates = updates.dropna(subset=CODE_COLUMN)
    superseded = lookup_join(
        register, valid_updates.select(CODE_COLUMN).distinct(), [CODE_COLUMN], "semi"
    )
    station_versions = clean_stations(
        union_by_name([superseded, valid_updates]).select(*RAW_STATION_COLUMNS)
    )
    affected_index_keys = (
        matching.build_station_keys(station_versions)
        .select(*matching.INDEX_KEY)
        .distinct()
    )
    match_keys = lookup_join(
        matching.build_facility_keys(table.read()),
        affected_index_keys,
        matching.INDEX_KEY,
        "semi",
    )
    match_keys = materialize(match_keys.select(*matching.FACILITY_MATCH_KEY).distinct())

    buckets = table.buckets_of(match_keys)
    flagged_keys = match_keys.withColumn("is_affected", F.lit(True))
    stored_links = salted_lookup_join(
        table.read(buckets), flagged_keys, matching.FACILITY_MATCH_KEY, ["report_id"]
    )
    stored_links = materialize(stored_links)
    old_links = stored_links.filter("is_affected")
    stations = clean_stations(
        register_changes.build_updated_register(register, updates)
    )
    index = matching.station_index(stations, only_for=match_keys)
    new_links = matching.link_facilities(old_links.select(*_LINK_INPUT_COLUMNS), index)
    new_links = materialize(new_links.select(*_LINK_COLUMNS))

    # Write the diff first, because it cannot be recomputed once the links are committed.
    changes = workspace.table(CHANGED_LINKS_TABLE).replace(
        _find_changed_links(old_links, new_links)
    )
    unaffected_links = stored_links.filter(F.isnull("is_affected")).select(
        *_LINK_COLUMNS
    )
    table.commit(unaffected_links.unionByName(new_links), replacing=buckets)
    return changes


def _find_changed_links(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    compared_fields = F.struct(
        *[F.col(column).alias(name) for name, column in _COMPARED_COLUMNS.items()]
    )
    joined = old_links.select("report_id", compared_fields.alias("old")).join(
        new_links.select("report_id", compared_fields.alias("new")), "report_id"
    )
    diff_columns = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _COMPARED_COLUMNS
        for side in ("old", "new")
    ]
    return joined.filter(F.col("old") != F.col("new")).select(
        "report_id", *diff_columns
    )
