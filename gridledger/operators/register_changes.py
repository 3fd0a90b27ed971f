"""Change data capture (CDC) for the station register: upserts and change history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import truncate_to_utc_month
from gridledger.functions.numbers import parse_quantity, total
from gridledger.functions.text import trim_and_lower
from gridledger.operators.cleaning import clean_stations
from gridledger.operators.matching import is_unsuspended
from gridledger.primitives.grouping import last_per_key
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.ordering import number_rows
from gridledger.storage.scratch import materialize

CODE_COLUMN = "accreditation_code"
WITHDRAWN = "withdrawn"

# Both columns are null for base register rows, so those rows sort before every update.
_CHANGE_ORDER = ("changed_at", "update_id")


def get_lines_without_code(df: DataFrame) -> DataFrame:
    """Return rows that cannot be merged because their accreditation code is null."""
    return df.filter(F.isnull(CODE_COLUMN))


def build_base_register(register: DataFrame) -> DataFrame:
    """Keep the last raw row per code, in the target schema of :func:`apply_updates`."""
    latest = last_per_key(
        register.dropna(subset=CODE_COLUMN), [CODE_COLUMN], ["register_id"]
    )
    return latest.drop("register_id", "source_file").withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp"),
            WITHDRAWN: F.lit(False),
            "in_base": F.lit(True),
        }
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per code by event time, regardless of arrival order or duplicates."""
    return last_per_key(
        updates.dropna(subset=CODE_COLUMN), [CODE_COLUMN], _CHANGE_ORDER
    )


def apply_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the register, replacing entire rows.

    A withdrawn code is kept as a tombstone so that an older, late-arriving update cannot restore
    it. The merge is therefore idempotent, and batches may be applied in any order.
    """
    combined = union_by_name([current, updates.dropna(subset=CODE_COLUMN)])
    in_base = (F.count_if("in_base") > 0).alias("was_in_base")
    merged = last_per_key(combined, [CODE_COLUMN], _CHANGE_ORDER, in_base)
    return merged.drop("in_base").withColumnRenamed("was_in_base", "in_base")


def get_active_stations(current: DataFrame) -> DataFrame:
    """Clean the non-withdrawn rows of a merged register and label each with its ``change_kind``."""
    change_kind = (
        F.when(F.isnull("update_id"), "kept")
        .when(F.col("in_base"), "updated")
        .otherwise("inserted")
    )
    stations = clean_stations(current.filter(~F.col(WITHDRAWN)))
    attribute_cols = stations.drop(*_CHANGE_ORDER, WITHDRAWN, "in_base").columns
    return stations.select(
        *attribute_cols, change_kind.alias("change_kind"), "update_id"
    )


def build_updated_register(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to the raw register without deduplicating the unchanged rows.

    ``register_id`` becomes a struct that sorts unchanged rows before updated rows.
    """

    def with_sort_key(df: DataFrame, source_rank: int, position_col: str) -> DataFrame:
        sort_key = F.struct(
            F.lit(source_rank).alias("part"), F.col(position_col).alias("position")
        )
        return df.withColumn("register_id", sort_key)

    latest_updates = get_latest_updates(updates)
    unchanged = lookup_join(
        register, latest_updates.select(CODE_COLUMN), [CODE_COLUMN], "anti"
    )
    upserts = latest_updates.filter(~F.col(WITHDRAWN))
    combined = union_by_name(
        [
            with_sort_key(unchanged, 0, "register_id"),
            with_sort_key(upserts, 1, "update_id"),
        ]
    )
    return combined.select(*register.columns)


def build_status_history(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's status and capacity.

    The register supplies an initial version with a null ``valid_from``. Versions that change
    neither value are dropped. Adjacent versions are found by a self-join on a global row number,
    since a window per code would put all updates of a frequently changed station in one task.
    """
    input_cols = [
        CODE_COLUMN,
        *_CHANGE_ORDER,
        WITHDRAWN,
        "suspension_status",
        "installed_capacity",
    ]
    base_versions = build_base_register(
        register.select("register_id", CODE_COLUMN, *input_cols[-2:])
    )
    update_versions = last_per_key(
        updates.dropna(subset=CODE_COLUMN).select(*input_cols),
        [CODE_COLUMN, "changed_at"],
        ["update_id"],
    )
    is_active = ~F.col(WITHDRAWN)
    tracked_values = F.struct(
        F.when(is_active, trim_and_lower("suspension_status"))
        .otherwise(WITHDRAWN)
        .alias("status"),
        F.when(is_active, parse_quantity("installed_capacity")).alias(
            "installed_capacity"
        ),
    )
    versions = union_by_name([base_versions, update_versions]).select(
        CODE_COLUMN,
        F.isnotnull("changed_at").alias("is_update"),
        F.col("changed_at").alias("valid_from"),
        tracked_values.alias("standing"),
    )

    order_cols = [CODE_COLUMN, "is_update", "valid_from"]
    position = F.col("position")

    def with_adjacent_value(
        df: DataFrame, offset: int, source_col: str, output_col: str
    ) -> DataFrame:
        shifted = df.select(
            (position - offset).alias("position"),
            CODE_COLUMN,
            F.col(source_col).alias(output_col),
        )
        return df.join(shifted, ["position", CODE_COLUMN], "left")

    with_previous = with_adjacent_value(
        number_rows(versions, order_cols, "position"), -1, "standing", "before"
    )
    changes = with_previous.filter(~F.col("standing").eqNullSafe(F.col("before")))
    changes = number_rows(changes.select(*versions.columns), order_cols, "position")
    start_positions = changes.groupBy(CODE_COLUMN).agg(F.min(position).alias("start"))
    return lookup_join(
        with_adjacent_value(changes, 1, "valid_from", "valid_to"),
        start_positions,
        [CODE_COLUMN],
    ).select(
        CODE_COLUMN,
        (position - F.col("start") + 1).cast("int").alias("version_no"),
        "standing.*",
        "valid_from",
        "valid_to",
    )


def compute_monthly_capacity(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the monthly count and capacity of unsuspended stations per state.

    Values are as of month end, and a null month represents the base register. A state has a row for
    every month from its first station to the last change in any state. Totals are running sums of
    deltas at the start and end of each version, which avoids exploding stations by month.
    """
    month_col = "month_start"
    order_cols = [*_CHANGE_ORDER, "register_id"]
    versions = clean_stations(
        union_by_name([register, updates]).dropna(subset=CODE_COLUMN)
    ).select(
        CODE_COLUMN,
        *order_cols,
        truncate_to_utc_month("changed_at").alias(month_col),
        "state",
        "installed_capacity",
        (is_unsuspended() & ~F.coalesce(WITHDRAWN, F.lit(False))).alias("counts"),
    )
    next_change_month = F.lead(month_col).over(
        Window.partitionBy(CODE_COLUMN).orderBy(month_col)
    )
    intervals = last_per_key(versions, [CODE_COLUMN, month_col], order_cols).withColumn(
        "until", next_change_month
    )

    def build_delta(date_col: str, sign: int) -> Column:
        return F.struct(F.col(date_col).alias(month_col), F.lit(sign).alias("sign"))

    deltas = F.array(
        build_delta(month_col, 1),
        F.when(F.isnotnull("until"), build_delta("until", -1)),
    )
    changes = materialize(
        intervals.filter("counts")
        .select("state", "installed_capacity", F.inline(F.array_compact(deltas)))
        .groupBy("state", month_col)
        .agg(
            F.sum("sign").alias("station_count"),
            total(F.col("sign") * F.col("installed_capacity")).alias("capacity_mw"),
        )
    )
    month_range = F.sequence(
        F.min(month_col), F.max(month_col), F.expr("INTERVAL 1 MONTH")
    )
    calendar = F.array_prepend(
        F.coalesce(month_range, F.array()), F.lit(None).cast("date")
    )
    states = (
        changes.select("state")
        .distinct()
        .withColumn("months", changes.agg(calendar).scalar())
    )
    grid = states.select("state", F.explode("months").alias(month_col))

    cumulative_window = Window.partitionBy("state").orderBy(month_col)
    running_totals = {
        name: F.sum(name).over(cumulative_window)
        for name in ("station_count", "capacity_mw")
    }
    monthly = lookup_join(grid, changes, ["state", month_col]).withColumns(
        running_totals
    )
    return monthly.dropna(subset="station_count")
