"""Table profiling: row counts, column types and missing values."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import has_text
from gridledger.primitives.joins import union_by_name


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return union_by_name(
        df.select(
            F.lit(table_name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table_name, df in tables.items()
    )


def list_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the columns of each table with their types, without reading any rows."""
    column_metadata = pa.Table.from_pylist(
        [
            {
                "table_name": table_name,
                "position": position,
                "column_name": name,
                "data_type": dtype,
            }
            for table_name, df in tables.items()
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
    )
    return next(iter(tables.values())).sparkSession.createDataFrame(column_metadata)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type and missing value count of every column, in one scan per table."""
    return union_by_name(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(~has_text(name) if dtype == "string" else F.isnull(name)).alias(
                "null_count"
            ),
        )
        for name, dtype in df.dtypes
    ]
    profile = df.select(F.array(*column_stats).alias("columns"))
    return profile.select(F.lit(table_name).alias("table_name"), F.inline("columns"))
