"""Parse CSV files and workbooks into a common record schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.primitives.joins import union_by_name
from gridledger.primitives.tasks import ensure_min_partitions
from gridledger.sources.csv_records import parse_csv_records
from gridledger.sources.workbook_records import read_workbook_records
from gridledger.vocabulary import NULL_VALUES


def is_workbook() -> Column:
    """Return whether ``file_name`` ends in ``.xlsx``. All other files are treated as CSV."""
    return F.col("file_name").rlike(r"(?i)\.xlsx\z")


def scan_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse the CSV files in ``files_df`` into records."""
    return _with_missing_as_null(parse_csv_records(files_df.filter(~is_workbook())))


def scan_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse the workbooks in ``files_df`` into records."""
    return _with_missing_as_null(
        read_workbook_records(
            ensure_min_partitions(files_df.filter(is_workbook()), "file_id")
        )
    )


def scan_files(files_df: DataFrame) -> DataFrame:
    """Parse all files into records with ``row_no`` and ``cells``, using null for missing values.

    File metadata columns are repeated on each record.
    """
    return union_by_name([scan_csv_files(files_df), scan_workbooks(files_df)])


def explode_cells(records_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-null cell, with its file ID, row number and column number."""
    cells_df = records_df.select(
        "file_id", "row_no", *extra_cols, F.posexplode("cells").alias("index", "cell")
    )
    col_no = (F.col("index") + 1).alias("col_no")
    return cells_df.dropna(subset="cell").select(
        "file_id", "row_no", col_no, *extra_cols, "cell"
    )


def _with_missing_as_null(records_df: DataFrame) -> DataFrame:
    values = F.transform("cells", lambda cell: F.when(~cell.isin(*NULL_VALUES), cell))
    return records_df.withColumn("cells", values)
