"""Read a landing folder of downloaded files as a ``source_files`` table."""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.primitives.ordering import number_rows
from gridledger.sources import datasets

_FACILITY_FILE_PATTERN = (
    rf"^{re.escape(datasets.FACILITY_FILE_PREFIX)}(\d{{4}})-\d{{2}}\.(?i:csv|xlsx)$"
)
_MEASURE_FILE_PATTERN = (
    rf"^{re.escape(datasets.MEASURE_FILE_PREFIX)}\d+_([a-z]+)\.(?i:csv|xlsx)$"
)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the source files in a folder, classifying each by file name.

    Names follow the manifest's convention and encode the dataset, period and state. File IDs are
    assigned in path order. Empty files are kept so that validation can reject them, as are files
    with unrecognised names, which get a null dataset and empty content.
    """
    raw_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    name = F.col("file_name")

    def extract_from_name(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(name, pattern, 1), F.lit(""))

    dataset = (
        F.when(name.rlike(_FACILITY_FILE_PATTERN), datasets.FACILITIES)
        .when(name.rlike(_MEASURE_FILE_PATTERN), datasets.MEASURES)
        .when(name == datasets.REGISTER_FILE_NAME, datasets.STATIONS)
    )
    listing = _list_input_files(raw_files).select(
        "path",
        dataset.alias("dataset"),
        name,
        extract_from_name(_FACILITY_FILE_PATTERN)
        .cast("int")
        .alias("reporting_year_start"),
        F.upper(extract_from_name(_MEASURE_FILE_PATTERN)).alias("state"),
    )
    contents = raw_files.select(
        F.col("_metadata.file_path").alias("path"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    ).filter(dataset.isNotNull())
    files = number_rows(listing, ["path"], "file_id").join(
        contents.drop(name), "path", "left"
    )
    return files.withColumn("file_bytes", F.coalesce("content", F.lit(b""))).drop(
        "path", "content"
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """List a DataFrame's input files, including the empty files that its scan skips."""
    paths = [path.replace(":///", ":/", 1) for path in df.inputFiles()]
    names = [unquote(path.rpartition("/")[2]) for path in paths]
    columns = {
        "path": pa.array(paths, pa.string()),
        "file_name": pa.array(names, pa.string()),
    }
    return df.sparkSession.createDataFrame(pa.table(columns))
