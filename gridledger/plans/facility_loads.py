"""Incremental loads that apply late-arriving and restated reports to the facility tables.

Every load is idempotent, so a failed load can be recovered by rerunning it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import FACILITY_KEY, FACILITY_REPORT_KEY, QUANTITY_COLUMNS
from gridledger.operators.dimensions import get_latest_facility_rows
from gridledger.operators.restatements import get_latest_lines, has_restatement_key
from gridledger.primitives.concurrency import run_concurrently
from gridledger.primitives.joins import union_by_name
from gridledger.primitives.ordering import continue_numbering, get_next_id, number_rows
from gridledger.storage.scratch import materialize
from gridledger.storage.workspace import Workspace

BY_PERIOD_TABLE = "facilities_by_period"
LINE_LOG_TABLE = "facility_line_log"
CURRENT_LINES_TABLE = "facility_current_lines"
UNKEYED_LINES_TABLE = "facility_unkeyed_lines"
DIMENSION_TABLE = "dim_facility_history"


def _build_period_filter(df: DataFrame, period_col: str) -> Column:
    """Build a filter on literal periods for partition pruning. The year range bounds the collect."""
    return F.col(period_col).isin(
        [value for (value,) in df.select(period_col).distinct().collect()]
    )


def load_periods(
    workspace: Workspace, facilities: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Write cleaned facility rows partitioned by period, and return the stored table.

    With ``since``, only partitions with a row that landed at or after that time are overwritten,
    each in full. The rows written record that timestamp in ``reloaded_since``.
    """
    period_col = "reporting_year_start"
    table = workspace.table(BY_PERIOD_TABLE, period_col)
    df = facilities.withColumn("reloaded_since", F.lit(since).cast("timestamp"))
    if since is None:
        return table.replace(df)
    new_rows = facilities.filter(F.col("landed_at") >= since)
    return table.replace_partitions(
        df.filter(_build_period_filter(new_rows, period_col))
    )


def merge_restatements(workspace: Workspace, batch: DataFrame) -> DataFrame:
    """Upsert cleaned rows into the current lines table, keyed by facility, company and period.

    The most recently landed line is current. Keyed lines are appended to a deduplicated log, and
    the affected periods are recomputed from that log alone. This keeps ``version_count`` correct
    regardless of batching or replays, and lets a retry restore a partition left partially
    overwritten by a crash. Rows missing a name or company are written to a separate table.
    """
    period_col = "reporting_period"
    log_table = workspace.table(LINE_LOG_TABLE, period_col)
    current_table = workspace.table(CURRENT_LINES_TABLE, period_col)
    lineage_cols = ("report_id", "landed_at", "source_file")
    lines = materialize(
        batch.select(*FACILITY_REPORT_KEY, *lineage_cols, *QUANTITY_COLUMNS)
    )
    keyed = lines.filter(has_restatement_key())
    unkeyed = lines.filter(~has_restatement_key())
    period_filter = _build_period_filter(keyed, period_col)

    logged_lines, _ = run_concurrently(
        workspace.spark,
        lambda: log_table.append_new(keyed, ["report_id"], among=period_filter),
        lambda: workspace.table(UNKEYED_LINES_TABLE).append_new(unkeyed, ["report_id"]),
    )
    return current_table.replace_partitions(
        get_latest_lines(logged_lines.filter(period_filter))
    )


def merge_facility_dimension(workspace: Workspace, batch: DataFrame) -> DataFrame:
    """Upsert cleaned rows into the facility dimension, preserving existing surrogate keys.

    Existing and incoming rows are deduplicated using the dimension's precedence rule, so a
    late-arriving file for an old year does not overwrite newer data. New facilities get the next
    ids in sequence. Only the buckets containing the batch's facilities are rewritten.
    """
    table = workspace.versioned_table(DIMENSION_TABLE, *FACILITY_KEY)
    id_col = "facility_id"
    if not table.exists():
        return table.commit(
            number_rows(get_latest_facility_rows(batch), FACILITY_KEY, id_col)
        )

    incoming = materialize(get_latest_facility_rows(batch))
    affected_buckets = table.buckets_of(incoming)
    existing = table.read(affected_buckets)
    latest = get_latest_facility_rows(union_by_name([existing, incoming]))
    next_id = get_next_id(table.read(), id_col)
    merged = continue_numbering(
        latest, existing, FACILITY_KEY, FACILITY_KEY, id_col, next_id
    )
    return table.commit(merged, replacing=affected_buckets)
