"""The warehouse job: builds six dimensions, a bridge table, four fact tables and two views."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.columns import FACILITY_KEY, FILE_POSITION_COLUMNS
from gridledger.operators import dimensions, facts, views
from gridledger.operators.profiles import count_table_rows
from gridledger.plans.ledger import Ledger
from gridledger.plans.reports import DataCheckError, write_report
from gridledger.plans.staging import StagedData, stage_exports
from gridledger.primitives.concurrency import map_concurrently, run_concurrently
from gridledger.primitives.joins import union_by_name
from gridledger.primitives.ordering import continue_numbering, get_next_id
from gridledger.primitives.salting import find_hot_keys, count_rows_per_key
from gridledger.storage import files
from gridledger.storage.database import Database
from gridledger.storage.workspace import Workspace


class TableSpec(NamedTuple):
    """A table's builder function and its inputs, passed as datasets followed by dimensions."""

    build: Callable[..., DataFrame]
    datasets: tuple[str, ...]
    dimensions: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


FACILITY_FACT = "fact_nger_facility_year"

TABLES = {
    "dim_state": TableSpec(
        dimensions.dim_state, ("facilities", "stations", "measures")
    ),
    "dim_reporting_period": TableSpec(dimensions.dim_reporting_period, ("facilities",)),
    "dim_abs_measure": TableSpec(dimensions.dim_abs_measure, ("measures", "coverage")),
    "dim_reporting_entity": TableSpec(dimensions.dim_reporting_entity, ("facilities",)),
    "dim_facility": TableSpec(dimensions.dim_facility, ("facilities",)),
    "dim_power_station": TableSpec(dimensions.dim_power_station, ("stations",)),
    "bridge_facility_power_station": TableSpec(
        facts.bridge_facility_power_station,
        ("links",),
        ("dim_facility", "dim_power_station"),
    ),
    FACILITY_FACT: TableSpec(
        facts.fact_nger_facility_year,
        ("numbered_facilities",),
        ("dim_facility", "dim_reporting_entity", "dim_state", "dim_reporting_period"),
        partition_by=("reporting_period_id",),
    ),
    "fact_facility_location": TableSpec(
        facts.fact_facility_location, ("located_links",), ("dim_facility", "dim_state")
    ),
    "fact_abs_state_measure": TableSpec(
        facts.fact_abs_state_measure, ("measures",), ("dim_abs_measure", "dim_state")
    ),
    "fact_state_year_summary": TableSpec(
        facts.fact_state_year_summary,
        ("state_years",),
        ("dim_state", "dim_reporting_period"),
    ),
}

# Natural keys of the dimensions whose surrogate keys stay stable across refreshes.
NATURAL_KEYS = {
    "dim_reporting_entity": ("reporting_entity_key",),
    "dim_facility": FACILITY_KEY,
    "dim_power_station": FILE_POSITION_COLUMNS,
}

# The map view inlines facilities with at least this share of all rows, which keeps the list short.
_HOT_KEY_MIN_SHARE = 0.005
_HOT_FACILITIES_FILE = "_hot_facilities.json"


class StarSchema:
    """Builds warehouse tables on demand and memoizes them.

    If a database is given, every table is written to it. Otherwise the fact tables stay lazy.
    Surrogate keys for companies, facilities and stations are reused from the ``earlier`` warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Ledger | StagedData,
        database: Database | None = None,
        earlier: Database | None = None,
    ) -> None:
        self.spark = spark
        self.data = data
        self.database = database
        self.earlier = earlier
        self._built: dict[str, DataFrame] = {}

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Build tables concurrently: all required dimensions first, then the remaining tables."""
        self._build(
            dimension
            for name in names
            for dimension in TABLES[name].dimensions or [name]
        )
        self._build(names)
        return {name: self._built[name] for name in names}

    def table(self, name: str) -> DataFrame:
        """Build one table."""
        return self.tables(name)[name]

    def _build(self, names: Iterable[str]) -> None:
        inputs_by_table = {
            name: [getattr(self.data, dataset) for dataset in TABLES[name].datasets]
            + [self._built[dimension] for dimension in TABLES[name].dimensions]
            for name in names
            if name not in self._built
        }

        def build_table(name: str) -> DataFrame:
            df = TABLES[name].build(*inputs_by_table[name])
            if self.earlier is not None and name in NATURAL_KEYS:
                df = _reuse_surrogate_keys(
                    df, self.earlier.read(name), NATURAL_KEYS[name]
                )
            if self.database is None:
                return df
            return self.database.replace(name, df, *TABLES[name].partition_by)

        self._built |= map_concurrently(self.spark, inputs_by_table, build_table)


def _reuse_surrogate_keys(
    dimension: DataFrame, previous_dimension: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    id_column = facts.id_column(dimension)
    ranked = dimension.withColumnRenamed(id_column, "_rank")
    next_id = get_next_id(previous_dimension, id_column)
    return continue_numbering(
        ranked, previous_dimension, key, ["_rank"], id_column, next_id
    ).drop("_rank")


def _record_hot_facilities(database: Database) -> None:
    """Save the hot facility keys that the map view should salt to mitigate skew."""
    key_counts = count_rows_per_key(database.read(FACILITY_FACT).select("facility_id"))
    hot_keys = find_hot_keys(key_counts, "salts", _HOT_KEY_MIN_SHARE)
    files.write_json(
        database.spark,
        f"{database.folder}/{_HOT_FACILITIES_FILE}",
        dict(hot_keys.collect()),
    )


def _create_view(database: Database, name: str) -> DataFrame:
    tables = {
        table: database.qualified(table) for table in views.get_source_tables(name)
    }
    salts = (
        files.read_json(database.spark, f"{database.folder}/{_HOT_FACILITIES_FILE}")
        or {}
    )
    return database.replace_view(name, views.build_view_sql(name, tables, salts))


def run_warehouse(
    workspace: Workspace,
    csv_dir: str | None = None,
    earlier: Database | None = None,
    from_tables: bool = False,
) -> DataFrame:
    """Build all tables and views from the processed exports. Return the tables' row counts.

    Pass ``csv_dir`` to load plain CSV files instead, and ``earlier`` to reuse a previous warehouse's
    surrogate keys. ``from_tables`` reads the exports' underlying tables and skips CSV parsing.
    """
    staged = stage_exports(workspace, csv_dir, from_tables)
    staged = staged if from_tables else staged.parsed_once()
    tables = StarSchema(workspace.spark, staged, workspace.warehouse, earlier).tables(
        *TABLES
    )
    _record_hot_facilities(workspace.warehouse)
    for name in views.VIEWS:
        _create_view(workspace.warehouse, name)
    return write_report(workspace, "warehouse_row_counts", count_table_rows(tables))


def publish_view(
    workspace: Workspace, data: Ledger | StagedData, name: str
) -> DataFrame:
    """Write only the tables that a view depends on, then create and return the view."""
    source_tables = StarSchema(workspace.spark, data, workspace.warehouse).tables(
        *views.get_source_tables(name)
    )
    if FACILITY_FACT in source_tables:
        _record_hot_facilities(workspace.warehouse)
    return _create_view(workspace.warehouse, name)


def check_referential_integrity(
    workspace: Workspace, tables: Mapping[str, DataFrame]
) -> None:
    """Raise :class:`DataCheckError` if any given fact or bridge table has orphaned foreign keys."""
    orphaned_keys = union_by_name(
        facts.dangling_ids(table, *map(tables.get, TABLES[name].dimensions)).withColumn(
            "table_name", F.lit(name)
        )
        for name, table in tables.items()
        if TABLES[name].dimensions
    )
    if not write_report(workspace, "dangling_ids", orphaned_keys).isEmpty():
        raise DataCheckError("the warehouse holds ids that no dimension has")


def audit_dropped_rows(workspace: Workspace, data: Ledger | StagedData) -> DataFrame:
    """Write the rows dropped from the facility fact table and validate its foreign keys.

    Return loaded and dropped totals per reporting period.
    """
    star_schema = StarSchema(workspace.spark, data, workspace.warehouse)
    fact = star_schema.table(FACILITY_FACT)
    dimension_tables = star_schema.tables(*TABLES[FACILITY_FACT].dimensions)
    dropped_rows = facts.find_dropped_rows(data.numbered_facilities, fact)
    stored_dropped_rows, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.table("dropped_facility_rows").replace(dropped_rows),
        lambda: check_referential_integrity(
            workspace, {FACILITY_FACT: fact, **dimension_tables}
        ),
    )
    return facts.summarize_load_outcomes(
        fact, dimension_tables["dim_reporting_period"], stored_dropped_rows
    )


def is_published(workspace: Workspace) -> bool:
    """Return whether every warehouse table has been fully written."""
    return workspace.warehouse.holds(TABLES)


def attach(workspace: Workspace) -> dict[str, DataFrame]:
    """Register the stored tables and their views in this session's catalog."""
    tables = workspace.warehouse.attach_all(TABLES)
    return tables | {
        name: _create_view(workspace.warehouse, name) for name in views.VIEWS
    }
