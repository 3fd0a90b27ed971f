"""Reader for processed datasets stored as plain CSV files by external tools."""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from gridledger.primitives.joins import union_by_name
from gridledger.storage.csv_export import number_records, with_record_positions

# Maps the original source headers, which external tools retain, to our column names.
_HEADER_ALIASES = {"type": "row_type", "comment": "station_comment"}


class MissingColumnsError(ValueError):
    """Raised when a file is missing required columns."""


def read_plain_csv(
    spark: SparkSession, path: str, schema: StructType, position_col: str | None = None
) -> DataFrame:
    """Read a UTF-8 CSV file or directory, optionally gzipped, and cast it to ``schema``.

    Columns are matched by header in each file, and extra columns are ignored. Only empty cells are
    null, strings are unchanged, and integers may end in ``.0``. If ``position_col`` is set, a
    1-based row number is added under that name, ordered by file name and position in the file.
    """
    typed_dfs = []
    for raw_df in _scans_by_header(spark, path):
        headers = {
            _resolve_column_name(header): header for header in reversed(raw_df.columns)
        }
        if missing := [name for name in schema.names if name not in headers]:
            raise MissingColumnsError(
                f"{raw_df.inputFiles()[0]} lacks {', '.join(missing)}"
            )
        typed_cols = [
            _cast_to_field_type(raw_df[f"`{headers[field.name]}`"], field)
            for field in schema
        ]
        typed_dfs.append(
            with_record_positions(raw_df).select(*typed_cols, "_file", "_line")
        )
    if not typed_dfs:
        raise FileNotFoundError(f"no CSV file with a header in {path}")
    df = union_by_name(typed_dfs)
    return (
        number_records(df, position_col) if position_col else df.select(*schema.names)
    )


def _scans_by_header(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield one scan per distinct header line, since a scan applies one schema to all its files."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    # collect_set makes Spark use hash aggregation. Without it, Spark would sort all the lines.
    headers_df = (
        with_record_positions(lines_df)
        .groupBy("_file")
        .agg(
            F.min_by("value", "_line").alias("header"),
            F.collect_set("_file").alias("path"),
        )
    )
    paths_by_header_df = headers_df.groupBy("header").agg(
        F.flatten(F.collect_list("path"))
    )
    for header, paths in paths_by_header_df.collect():
        yield spark.read.csv(
            list(map(unquote, paths)),
            header=True,
            multiLine=True,
            escape='"',
            lineSep="\r\n" if header.endswith("\r") else "\n",
        )


def _resolve_column_name(header: str) -> str:
    name = header.removeprefix("\N{BYTE ORDER MARK}").strip().lower()
    return _HEADER_ALIASES.get(name, name)


def _cast_to_field_type(column: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        column = F.regexp_replace(column, r"\.0+\z", "")
    return column.cast(field.dataType).alias(field.name)
