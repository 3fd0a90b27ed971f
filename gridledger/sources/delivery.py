"""Parse a delivery of raw files once, validate it and map its rows to standard column names."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import (
    RAW_FACILITY_COLUMNS,
    RAW_MEASURE_COLUMNS,
    RAW_STATION_COLUMNS,
    year_column,
)
from gridledger.periods import DEFAULT_YEARS, YearRange
from gridledger.primitives.salting import salted_lookup_join
from gridledger.sources.datasets import (
    FACILITIES,
    MEASURES,
    REQUIRED_COLUMNS,
    STATIONS,
    columns_for_dataset,
)
from gridledger.sources.layouts import MAX_HEADER_ROW, detect_file_layouts
from gridledger.sources.records import scan_files
from gridledger.storage.scratch import materialize

OK = "ok"

# Map column (header to text) holding the cells of a row that match no known column.
OTHER_CELLS = "other_cells"

_FILE_METADATA_COLUMNS = (
    "file_id",
    "dataset",
    "file_name",
    "reporting_year_start",
    "state",
)
_VALIDATION_COLUMNS = (
    "file_id",
    "dataset",
    "file_name",
    "status",
    "missing_columns",
    "data_rows",
)


def select_files_to_load(
    files: DataFrame, years: YearRange, *datasets: str
) -> DataFrame:
    """Filter to the files needed for the given datasets and years, to avoid parsing the rest.

    Files with an unknown dataset could be relevant, so they are kept and reported as rejected.
    """
    dataset = F.col("dataset")
    is_in_scope = (
        dataset.isin(*datasets)
        & ((dataset != FACILITIES) | years.covers(F.col("reporting_year_start")))
        & ((dataset != MEASURES) | F.col("state").isNotNull())
    )
    return files.filter(is_in_scope | dataset.isNull())


@dataclass(frozen=True)
class Delivery:
    """Materialized records of a batch of files, plus each file's layout and validation status."""

    records: DataFrame
    files: DataFrame
    years: YearRange

    @classmethod
    def parse(cls, files: DataFrame, years: YearRange = DEFAULT_YEARS) -> "Delivery":
        """Parse and validate a ``source_files`` table. Invalid files never fail the job."""
        is_empty = (F.length("file_bytes") == 0).alias("is_empty")
        scanned = scan_files(
            files.select(*_FILE_METADATA_COLUMNS, is_empty, "file_bytes")
        )
        # Filter after materializing so that Spark does not split every record twice.
        is_populated = F.exists("cells", lambda cell: cell.isNotNull())
        materialized = materialize(scanned.withColumn("filled", is_populated))
        records = materialized.filter("filled")

        # Encode the populated top rows as a bitmask so that Spark can aggregate without sorting.
        is_top_row = F.col("filled") & (F.col("row_no") <= MAX_HEADER_ROW)
        file_stats = materialized.groupBy(
            *_FILE_METADATA_COLUMNS, "is_empty", "encoding"
        ).agg(
            F.count_if("filled").alias("filled_rows"),
            F.bit_or(
                F.when(is_top_row, _row_bitmask(F.col("row_no"))).otherwise(0)
            ).alias("top_rows"),
        )
        metadata = file_stats.join(
            detect_file_layouts(records).drop("raw_headers"), "file_id", "left"
        )
        return cls(
            records, materialize(_with_validation_status(metadata, years)), years
        )

    def verdicts(self) -> DataFrame:
        """Return each file's validation ``status``, missing columns and data row count."""
        return self.files.select(*_VALIDATION_COLUMNS)

    def refused(self) -> DataFrame:
        """Return the files that failed validation, with the rejection reason."""
        return self.verdicts().filter(F.col("status") != OK).drop("data_rows")

    def accepted(self, dataset: str) -> DataFrame:
        """Return the files of a dataset that passed validation."""
        return self.files.filter(
            (F.col("status") == OK) & (F.col("dataset") == dataset)
        )

    def facility_lines(self) -> DataFrame:
        """Return facility rows: those of type ``F``, or all rows if a file has no ``row_type``."""
        has_row_type = F.array_position("column_names", "row_type") > 0
        files = self.accepted(FACILITIES).withColumn("is_typed", has_row_type)
        column_map = {name: name for name in RAW_FACILITY_COLUMNS}
        rows = self._lines(
            FACILITIES, files, column_map, "reporting_year_start", "is_typed"
        )
        return rows.filter(~F.col("is_typed") | (F.col("row_type") == "F")).drop(
            "is_typed"
        )

    def station_lines(self) -> DataFrame:
        """Return all data rows from the accepted register files."""
        column_map = {name: name for name in RAW_STATION_COLUMNS}
        return self._lines(STATIONS, self.accepted(STATIONS), column_map)

    def measure_lines(self) -> DataFrame:
        """Return all indicator rows, with the source file's state and one column per year."""
        column_map = {name: name for name in RAW_MEASURE_COLUMNS}
        column_map |= {year_column(year): str(year) for year in self.years.end_years}
        return self._lines(MEASURES, self.accepted(MEASURES), column_map, "state").drop(
            OTHER_CELLS
        )

    def _lines(
        self,
        dataset: str,
        files: DataFrame,
        column_map: Mapping[str, str],
        *file_columns: str
    ) -> DataFrame:
        """Select each data row's cells by header, using the leftmost of any duplicate headers."""
        positions = F.array(
            *[F.array_position("column_names", name) for name in column_map.values()]
        )
        layouts = files.withColumn("places", positions.cast("array<int>")).select(
            "file_id",
            F.col("file_name").alias("source_file"),
            *file_columns,
            "header_row",
            "places",
            _unmapped_columns().alias("others"),
        )
        dataset_records = self.records.filter(F.col("dataset") == dataset)
        records = dataset_records.select("file_id", "row_no", "cells")
        rows = salted_lookup_join(records, layouts, ["file_id"], ["row_no"], "inner")

        def get_cell(col_no: Column) -> Column:
            return F.get("cells", col_no - 1)

        return rows.filter(F.col("row_no") > F.col("header_row")).select(
            "file_id",
            "row_no",
            "source_file",
            *file_columns,
            *[
                get_cell(F.col("places")[index]).alias(name)
                for index, name in enumerate(column_map)
            ],
            F.transform_values("others", lambda _, col_no: get_cell(col_no)).alias(
                OTHER_CELLS
            ),
        )


def _unmapped_columns() -> Column:
    """Map the header of each column that is not in ``places`` to its column number.

    Blank and duplicate headers are disambiguated by appending ``#`` and the column number.
    """

    def build_entry(name: Column, index: Column) -> Column:
        col_no = index + 1
        is_usable_key = (name != "") & (
            F.array_position("column_names", name) == col_no
        )
        suffixed_name = F.concat(
            F.coalesce(name, F.lit("")), F.lit("#"), col_no.cast("string")
        )
        return F.struct(F.when(is_usable_key, name).otherwise(suffixed_name), col_no)

    columns = F.map_from_entries(F.transform("column_names", build_entry))
    return F.map_filter(columns, lambda _, col_no: ~F.array_contains("places", col_no))


def _row_bitmask(row_no: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), row_no)


def _with_validation_status(files: DataFrame, years: YearRange) -> DataFrame:
    present_columns = F.coalesce(F.array_compact("column_names"), F.array())
    missing_columns = F.array_except(
        columns_for_dataset(REQUIRED_COLUMNS), present_columns
    )
    has_years = F.arrays_overlap(
        present_columns, F.lit([str(year) for year in years.end_years])
    )

    status = (
        F.when(F.isnull("dataset"), "unknown_name")
        .when(F.col("is_empty"), "empty")
        .when(F.col("filled_rows") == 0, "unreadable")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when((F.col("dataset") == MEASURES) & ~has_years, "no_year_columns")
        .otherwise(OK)
    )
    header_mask = _row_bitmask(F.coalesce("header_row", F.lit(1)) + 1) - 1
    header_row_count = F.bit_count(F.col("top_rows").bitwiseAND(header_mask))
    return files.withColumn("status", status).withColumns(
        {
            "missing_columns": F.when(
                F.col("status") == "missing_columns", F.array_join(missing_columns, ",")
            ),
            "data_rows": F.when(
                F.col("status") == OK, F.col("filled_rows") - header_row_count
            ),
        }
    )
