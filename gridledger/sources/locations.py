"""Reader for previously geocoded facility coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.columns import COORDINATE_COLUMNS
from gridledger.functions.numbers import parse_decimal
from gridledger.functions.text import state_code


def read_known_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with ``facility_name``, ``state``, ``latitude`` and ``longitude`` columns.

    Extra columns are ignored, so a previous export of geocoded facility-years is valid input.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    return raw_df.select(
        "facility_name",
        state_code("state").alias("state"),
        *[parse_decimal(F.col(name)).alias(name) for name in COORDINATE_COLUMNS],
    )
