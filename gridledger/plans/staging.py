"""Typed staging views over the six processed CSV exports that feed the warehouse."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gridledger.functions.text import empty_as_null
from gridledger.operators.facts import LOCATED_LINK_COLUMNS
from gridledger.plans import outputs
from gridledger.plans.handover import read_exported_tables, read_inputs
from gridledger.plans.ledger import Ledger
from gridledger.primitives.concurrency import map_concurrently
from gridledger.storage.scratch import materialize
from gridledger.storage.workspace import Workspace

# Maps each StagedData field to its source export.
EXPORTS = {
    "facilities": outputs.FACILITIES.export,
    "stations": outputs.STATIONS.export,
    "measures": outputs.MEASURES.export,
    "coverage": outputs.COVERAGE.export,
    "state_years": outputs.STATE_YEARS.export,
    "located_links": outputs.GEOCODED_EXPORT,
}
VIEWS = tuple(f"stg_{export}" for export in EXPORTS.values())


@dataclass(frozen=True)
class StagedData:
    """The staging views, exposed under the same dataset names as :class:`Ledger`."""

    facilities: DataFrame
    stations: DataFrame
    measures: DataFrame
    coverage: DataFrame
    state_years: DataFrame
    located_links: DataFrame

    @property
    def numbered_facilities(self) -> DataFrame:
        """The exported facility rows, which are already numbered."""
        return self.facilities

    @property
    def links(self) -> DataFrame:
        """The geocoded rows, which include the station link columns."""
        return self.located_links

    def parsed_once(self) -> "StagedData":
        """Materialize the required columns of the large views as Parquet, as each feeds several tables."""
        large_views = {
            "facilities": self.facilities,
            "stations": self.stations,
            "located_links": self.located_links.select(*LOCATED_LINK_COLUMNS),
        }
        spark = self.facilities.sparkSession
        materialized = map_concurrently(
            spark,
            large_views,
            lambda field: materialize(large_views[field], compact=True),
        )
        return replace(self, **materialized)


def stage_exports(
    workspace: Workspace, csv_dir: str | None = None, from_tables: bool = False
) -> StagedData:
    """Register each export as the temp view ``stg_<name>``, converting empty strings to null.

    Pass ``csv_dir`` to stage plain CSV files from that directory instead, or ``from_tables`` to stage
    the exports' underlying tables. Missing or incomplete CSV inputs are all reported in one error.
    """
    if from_tables:
        inputs = read_exported_tables(workspace, EXPORTS.values())
    else:
        inputs = read_inputs(workspace, EXPORTS.values(), csv_dir)
    for view, df in zip(VIEWS, inputs.values()):
        empty_as_null(df).createOrReplaceTempView(view)
    return StagedData(
        **{field: workspace.spark.table(view) for field, view in zip(EXPORTS, VIEWS)}
    )


def export_for_staging(workspace: Workspace, ledger: Ledger) -> None:
    """Write the six exports, unsorted, directly from the input tables, skipping the upstream jobs."""
    data = StagedData(
        facilities=ledger.numbered_facilities,
        stations=ledger.stations,
        measures=ledger.measures,
        coverage=ledger.coverage,
        state_years=ledger.state_years,
        located_links=ledger.geocoded,
    )
    map_concurrently(
        workspace.spark,
        EXPORTS,
        lambda field: workspace.export(EXPORTS[field]).write(getattr(data, field)),
    )
