"""Table names, export names and sort orders for the published datasets."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from gridledger.columns import get_source_order_columns
from gridledger.storage.csv_export import CsvExport
from gridledger.storage.workspace import Workspace


class OutputSpec(NamedTuple):
    """A dataset that is published both as a table and as a sorted CSV export."""

    table: str
    export: str
    order: tuple[str, ...]
    has_source_lines: bool = True

    def write_export(self, workspace: Workspace, df: DataFrame) -> CsvExport:
        """Write ``df`` as a sorted CSV export.

        Source order breaks ties, which makes the export deterministic and lets the sort split
        skewed keys across partitions.
        """
        tiebreaker_cols = get_source_order_columns(df) if self.has_source_lines else ()
        export = workspace.export(self.export)
        export.write(df, [*self.order, *tiebreaker_cols])
        return export


_FACILITY_ORDER = ("reporting_year_end", "state", "reporting_entity", "facility_name")

FACILITIES = OutputSpec("nger_facilities", "nger_facility_clean", _FACILITY_ORDER)
STATIONS = OutputSpec(
    "cer_power_stations", "cer_power_stations_clean", ("state", "power_station_name")
)
MEASURES = OutputSpec(
    "abs_state_measures",
    "abs_state_measures_clean",
    ("state", "measure_code", "abs_reference_year"),
)
COVERAGE = OutputSpec(
    "abs_measure_coverage",
    "abs_measure_coverage",
    ("measure_code", "parent_description", "description"),
    has_source_lines=False,
)
CONSOLIDATED = OutputSpec(
    "consolidated_facility_year", "consolidated_facility_year", _FACILITY_ORDER
)
STATE_YEARS = OutputSpec(
    "integrated_state_year",
    "integrated_state_year",
    ("reporting_year_end", "state"),
    has_source_lines=False,
)

INTEGRATION_OUTPUTS = {
    output.table: output
    for output in (FACILITIES, STATIONS, MEASURES, COVERAGE, CONSOLIDATED, STATE_YEARS)
}

GEOCODED_EXPORT = "facility_geocoded"
