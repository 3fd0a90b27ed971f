"""Header detection and mapping of source columns to a canonical schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import header_key
from gridledger.primitives.grouping import first_per_key
from gridledger.primitives.tasks import filter_without_pushdown
from gridledger.sources.datasets import FACILITIES, KNOWN_COLUMNS, columns_for_dataset
from gridledger.sources.records import is_workbook
from gridledger.vocabulary import FACILITY_HEADER_ALIASES, RESERVED_HEADERS

# Last row of a sheet to search for the header, which may be preceded by title rows.
MAX_HEADER_ROW = 10


def detect_file_layouts(records: DataFrame) -> DataFrame:
    """Return each file's ``header_row`` and three arrays with one element per column.

    The arrays are ``raw_headers``, ``normalized_headers`` and the resolved ``column_names``. A CSV
    file's header is its first record. A workbook's header is the first of its top rows to contain
    ``facility_name`` and either ``reporting_entity`` or ``state``, falling back to its first row.
    """
    row_no = F.col("row_no")
    top_rows = records.filter(
        (row_no <= MAX_HEADER_ROW) & ((row_no == 1) | is_workbook())
    ).select(
        "file_id",
        "dataset",
        row_no.alias("header_row"),
        F.col("cells").alias("raw_headers"),
        F.transform("cells", lambda cell: header_key(cell)).alias("normalized_headers"),
    )
    is_header = _has_header("facility_name") & (
        _has_header("reporting_entity") | _has_header("state")
    )
    candidates = filter_without_pushdown(
        top_rows, is_header | (F.col("header_row") == 1)
    )
    headers = first_per_key(candidates, ["file_id"], [~is_header, "header_row"])
    names = F.transform("normalized_headers", _resolve_column_name)
    return headers.withColumn("column_names", names).drop("dataset")


def explode_headers(layouts: DataFrame) -> DataFrame:
    """Return one row per header cell, with its normalized form and resolved column name."""
    headers = F.arrays_zip("raw_headers", "normalized_headers", "column_names")
    cells = layouts.select(
        "file_id", "header_row", F.posexplode(headers).alias("index", "header")
    )
    return cells.select(
        "file_id",
        (F.col("index") + 1).alias("col_no"),
        "header_row",
        F.col("header.raw_headers").alias("raw_header"),
        F.col("header.normalized_headers").alias("normalized_header"),
        F.col("header.column_names").alias("column_name"),
    ).dropna(subset="raw_header")


def summarize_schema_drift(files: DataFrame) -> DataFrame:
    """Group a delivery's parsed files by format and header to report schema drift.

    An unknown column together with a missing one suggests a rename that needs a new alias. Year
    columns are not reported as unknown or missing.
    """
    known = columns_for_dataset(KNOWN_COLUMNS)
    names = F.array_compact("column_names")
    unknown = F.filter(
        F.array_except(names, known), lambda name: ~name.rlike(r"^\d{4}$")
    )
    renamed = F.array_except(
        "normalized_headers", F.concat(names, F.lit(list(RESERVED_HEADERS)))
    )
    drift_columns = {
        "headers": F.col("normalized_headers"),
        "aliases_used": renamed,
        "unknown_columns": unknown,
        "absent_columns": F.array_except(known, names),
    }
    return (
        files.dropna(subset="header_row")
        .groupBy(
            "dataset",
            F.coalesce("encoding", F.lit("xlsx")).alias("file_format"),
            "header_row",
            *[
                F.array_join(array_col, ",").alias(name)
                for name, array_col in drift_columns.items()
            ],
        )
        .agg(F.count("*").alias("file_count"), F.min("file_id").alias("first_file_id"))
    )


def _has_header(name: str) -> Column:
    return F.array_position("normalized_headers", name) > 0


def _resolve_column_name(header: Column) -> Column:
    """Rename a reserved header, or resolve an alias if its file has no higher-priority header."""
    name = header
    for reserved, replacement in RESERVED_HEADERS.items():
        name = F.when(header == reserved, replacement).otherwise(name)
    for column, aliases in FACILITY_HEADER_ALIASES.items():
        is_unresolved = (F.col("dataset") == FACILITIES) & ~_has_header(column)
        for alias in aliases:
            name = F.when((header == alias) & is_unresolved, column).otherwise(name)
            is_unresolved &= ~_has_header(alias)
    return name
