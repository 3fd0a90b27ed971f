"""Geocoding job: add coordinates to consolidated facility-years and publish the geocoded database."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import empty_as_null
from gridledger.operators import gazetteer, geocoding
from gridledger.operators.profiles import list_column_types, count_table_rows
from gridledger.plans import integration, outputs
from gridledger.plans.handover import read_exported_tables, read_inputs
from gridledger.plans.reports import write_report, require_same_count
from gridledger.primitives.concurrency import idle, run_concurrently
from gridledger.storage.scratch import materialize
from gridledger.storage.workspace import Workspace

CACHE_TABLE = "geocode_cache"
LOCATIONS_TABLE = "facility_locations"
PENDING_TABLE = "pending_addresses"
RETRY_QUEUE_TABLE = "geocode_retry_queue"
EVICTED_ADDRESSES_TABLE = "forgotten_addresses"
MISS_RATE_TABLE = "geocode_miss_rate"


def merge_seed_entries(
    workspace: Workspace, seed: DataFrame, forget_misses: bool = False
) -> DataFrame:
    """Insert the ``seed`` entries whose address is not yet cached, and return the updated cache.

    With ``forget_misses``, cached misses (entries without coordinates) are first recorded for retry
    and evicted, and misses in ``seed`` are skipped. Cached hits are never updated.
    """
    table = workspace.versioned_table(CACHE_TABLE)
    seed_entries = gazetteer.mark_as_cached(seed)
    is_hit = F.isnotnull("latitude")
    if not table.exists():
        return table.commit(
            seed_entries.filter(is_hit) if forget_misses else seed_entries
        )
    existing = table.read()
    if not forget_misses:
        return table.append(seed_entries.join(existing, "query_text", "anti"))
    workspace.table(EVICTED_ADDRESSES_TABLE).replace(
        existing.filter(~is_hit).select("query_text", "cached_at")
    )
    hits = existing.filter(is_hit)
    return table.commit(
        hits.unionByName(seed_entries.filter(is_hit).join(hits, "query_text", "anti"))
    )


def refresh_cache(
    workspace: Workspace, seed: DataFrame, responses: DataFrame
) -> DataFrame:
    """Merge ``seed`` and then the logged responses into the stored cache, and return it.

    Only new entries are written, so merging the same log is idempotent.
    """
    seeded_cache = merge_seed_entries(workspace, seed)
    return workspace.versioned_table(CACHE_TABLE).append(
        gazetteer.build_new_cache_entries(seeded_cache, responses)
    )


def locate_facilities(
    workspace: Workspace,
    queries: DataFrame,
    seed: DataFrame,
    responses: DataFrame,
    forget_misses: bool = False,
) -> DataFrame:
    """Refresh the cache, resolve ranked address queries, and overwrite and return the locations.

    Addresses whose requests all failed are queued for retry before the merge caches them as misses.
    Addresses never requested are recorded as pending, and a later run picks up their responses.
    """
    seeded_cache = merge_seed_entries(workspace, seed, forget_misses)
    new_entries, failed_addresses, queries = run_concurrently(
        workspace.spark,
        partial(
            materialize, gazetteer.build_new_cache_entries(seeded_cache, responses)
        ),
        partial(materialize, gazetteer.find_failed_addresses(seeded_cache, responses)),
        partial(materialize, queries),
    )
    retry_queue = geocoding.build_retry_queue(
        queries, seeded_cache.unionByName(new_entries), failed_addresses
    )
    workspace.table(RETRY_QUEUE_TABLE).replace(retry_queue)

    cache = workspace.versioned_table(CACHE_TABLE).append(new_entries)
    locations, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.table(LOCATIONS_TABLE).replace(
            geocoding.resolve_locations(queries, cache)
        ),
        lambda: workspace.table(PENDING_TABLE).replace(
            geocoding.pending_queries(queries, cache)
        ),
    )
    write_report(workspace, MISS_RATE_TABLE, geocoding.compute_miss_rate(locations))
    return locations


def publish_snapshot(workspace: Workspace, geocoded: DataFrame) -> dict[str, DataFrame]:
    """Copy the integration database, replacing its consolidated table with the geocoded rows."""
    tables = integration.attach(workspace) | {
        outputs.CONSOLIDATED.table: empty_as_null(geocoded)
    }
    published = workspace.geocoded.replace_all(tables)
    write_report(workspace, "snapshot_columns", list_column_types(published))
    return published


def compare_snapshot(workspace: Workspace) -> DataFrame:
    """Compare each snapshot table with its source table, reporting row counts and added columns."""
    old_tables, new_tables = (
        {name: database.read(name) for name in outputs.INTEGRATION_OUTPUTS}
        for database in (workspace.integrated, workspace.geocoded)
    )
    added_cols_expr = F.lit(None).cast("string")
    for name in outputs.INTEGRATION_OUTPUTS:
        if added_cols := sorted(
            set(new_tables[name].columns) - set(old_tables[name].columns)
        ):
            added_cols_expr = F.when(
                F.col("table_name") == name, ",".join(added_cols)
            ).otherwise(added_cols_expr)
    old_counts = count_table_rows(old_tables).withColumnRenamed(
        "row_count", "old_row_count"
    )
    new_counts = count_table_rows(new_tables).withColumnRenamed(
        "row_count", "new_row_count"
    )
    return old_counts.join(new_counts, "table_name").withColumn(
        "added_columns", added_cols_expr
    )


def run_geocoding(
    workspace: Workspace,
    seed_cache: DataFrame,
    responses: DataFrame,
    states: DataFrame,
    forget_misses: bool = False,
    csv_dir: str | None = None,
    from_tables: bool = False,
    meanwhile: Callable[[], object] = idle,
) -> DataFrame:
    """Geocode and publish the exported consolidated facility-years. Return the audit report.

    Nothing is published if the coordinate join changes the row count. With ``csv_dir``, the input
    is read from plain CSV in that directory and becomes the only table in the geocoded database.
    With ``from_tables``, it is read from the export's source table, and no CSV is parsed.
    ``meanwhile`` is a callback that depends only on the geocoded database and runs concurrently
    with the CSV export.
    """
    spark = workspace.spark
    source = outputs.CONSOLIDATED
    if from_tables:
        consolidated = read_exported_tables(workspace, [source.export])[source.export]
    else:
        exported = read_inputs(workspace, [source.export], csv_dir)[source.export]
        consolidated = materialize(exported, compact=True)
    queries = geocoding.address_queries(consolidated, states)
    locations = locate_facilities(
        workspace, queries, seed_cache, responses, forget_misses
    )

    # The audit joins only the name columns, so the wide rows are joined just once, at publish time.
    with_coordinates = geocoding.attach_coordinates(consolidated, locations)
    audit_metrics = geocoding.audit_geocoding(consolidated, locations, with_coordinates)
    audit, _ = run_concurrently(
        spark,
        lambda: write_report(workspace, "geocode_audit", audit_metrics),
        lambda: write_report(
            workspace,
            "geocode_failures",
            geocoding.find_unlocated_facilities(locations),
        ),
    )
    require_same_count(
        "adding coordinates", *audit.select("rows_before", "rows_after").first()
    )

    if csv_dir:
        published = workspace.geocoded.replace_all({source.table: with_coordinates})
    else:
        published = publish_snapshot(workspace, with_coordinates)
    geocoded = published[source.table]
    cache = workspace.versioned_table(CACHE_TABLE).read()
    run_concurrently(
        spark,
        lambda: workspace.export(outputs.GEOCODED_EXPORT).write(geocoded),
        lambda: write_report(
            workspace,
            "geocoding_row_counts",
            count_table_rows(published | {CACHE_TABLE: cache}),
        ),
        meanwhile,
    )
    return audit


def is_published(workspace: Workspace) -> bool:
    """Return whether all of the job's outputs have been fully written."""
    return (
        workspace.table(CACHE_TABLE).exists()
        and workspace.geocoded.holds(outputs.INTEGRATION_OUTPUTS)
        and workspace.export(outputs.GEOCODED_EXPORT).exists()
    )


def attach(workspace: Workspace) -> dict[str, DataFrame]:
    """Register the job's stored tables in this session's catalog."""
    return workspace.geocoded.attach_all(outputs.INTEGRATION_OUTPUTS)
