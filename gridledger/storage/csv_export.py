"""CSV exports that are compatible with external tools and round-trip losslessly."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StringType, StructField, StructType

from gridledger.primitives.ordering import ascending, add_running_totals
from gridledger.primitives.salting import salted_lookup_join
from gridledger.storage import files
from gridledger.storage.scratch import materialize

# RFC 4180 quoting: quotes are escaped by doubling and backslashes are literal.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Higher compression levels are much slower for little size reduction.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Spark pads part numbers to five digits, so file names beyond this limit would sort incorrectly.
_MAX_SORTED_FILES = 100_000

# Multiline CSV files are not splittable, so cap their size to limit the work per read task.
RECORDS_PER_FILE = 500_000


def with_record_positions(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_line`` to a scan of unsplit files, for :func:`number_records`."""
    # Each file is read by a single task, so the IDs are consecutive within a file.
    position_cols = {
        "_file": F.col("_metadata.file_path"),
        "_line": F.monotonically_increasing_id(),
    }
    return df.withColumns(position_cols)


def number_records(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number in ``_file``, ``_line`` order without sorting the records."""
    df = materialize(df)
    file_stats_df = df.groupBy("_file").agg(
        F.min("_line").alias("first"), F.count("*").alias("size")
    )
    file_stats_df = file_stats_df.withColumn("all", F.lit(0))
    cumulative_df = add_running_totals(
        file_stats_df, ["all"], ["_file"], {"end": F.col("size")}
    )
    offset = F.col("end") - F.col("size") - F.col("first") + 1
    offsets_df = materialize(cumulative_df.select("_file", offset.alias("_shift")))
    joined_df = salted_lookup_join(df, offsets_df, ["_file"], ["_line"])
    row_number = (F.col("_line") + F.col("_shift")).alias(name)
    return joined_df.select(row_number, "*").drop("_file", "_line", "_shift")


def _nested_types(schema: StructType) -> dict[str, DataType]:
    """Return the types of nested columns, which are written as JSON as CSV cannot store them."""
    return {
        field.name: field.dataType
        for field in schema
        if not isinstance(field.dataType, AtomicType)
    }


@dataclass(frozen=True)
class CsvExport:
    """A directory of CSV files with headers, plus a sidecar schema file.

    If ``compressed`` is set, files are written as ``.csv.gz``. This does not reduce parallelism,
    since each file is read by a single task anyway. Reads handle both formats transparently.
    """

    spark: SparkSession
    folder: str
    compressed: bool = False

    def exists(self) -> bool:
        """Return whether the export has been committed."""
        return files.is_committed(self.spark, self.folder)

    def write(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite the export. With ``order``, rows are sorted across files in file name order."""
        files.require_replaceable(self.spark, self.folder)
        output_df = self._sorted(df, order) if order else df
        output_df = output_df.withColumns(
            {name: F.to_json(name) for name in _nested_types(df.schema)}
        )
        options = _CSV_OPTIONS | GZIP_OPTIONS if self.compressed else _CSV_OPTIONS
        output_df.write.options(**options, maxRecordsPerFile=RECORDS_PER_FILE).csv(
            self.folder,
            mode="overwrite",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        files.seal(self.spark, self.folder, df.schema)

    def read(self) -> DataFrame:
        """Read the export with its original column types."""
        schema = files.read_committed_schema(self.spark, self.folder)
        nested_types = _nested_types(schema)
        csv_fields = [
            (
                StructField(field.name, StringType())
                if field.name in nested_types
                else field
            )
            for field in schema
        ]
        # A random null marker matches no cell, so quoted empty strings stay distinct from nulls.
        df = self.spark.read.options(**_CSV_OPTIONS).csv(
            self.folder,
            schema=StructType(csv_fields),
            multiLine=True,
            mode="FAILFAST",
            nullValue=uuid.uuid4().hex,
        )
        return df.withColumns(
            {name: F.from_json(name, dtype) for name, dtype in nested_types.items()}
        )

    def read_in_order(self, position: str) -> DataFrame:
        """Read the export with a 1-based row number, ordered by file name and position in file."""
        return number_records(with_record_positions(self.read()), position)

    def _sorted(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        sort_keys = ascending(order)
        if (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            <= _MAX_SORTED_FILES
        ):
            return df.orderBy(*sort_keys)
        return df.repartitionByRange(
            _MAX_SORTED_FILES, *sort_keys
        ).sortWithinPartitions(*sort_keys)
