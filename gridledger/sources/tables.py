"""Schemas and readers for the raw input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.columns import RAW_FACILITY_COLUMNS, RAW_STATION_COLUMNS
from gridledger.vocabulary import STATE_NAMES


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


# The indicator table (state_measures) gains a column every year, so its schema is inferred.
SCHEMAS: dict[str, str | None] = {
    "facility_reports": (
        "report_id bigint, source_file string, reporting_year_start int, landed_at timestamp, "
        + _string_columns_ddl(RAW_FACILITY_COLUMNS)
    ),
    "station_register": f"register_id bigint, source_file string, {_string_columns_ddl(RAW_STATION_COLUMNS)}",
    "station_updates": (
        f"update_id bigint, changed_at timestamp, withdrawn boolean, {_string_columns_ddl(RAW_STATION_COLUMNS)}"
    ),
    "state_measures": None,
    "source_files": (
        "file_id bigint, portal_id bigint, dataset string, file_name string, "
        "reporting_year_start int, state string, landed_at timestamp, file_bytes binary"
    ),
    "portals": "portal_id bigint, index_url string, register_url string, measures_base_url string",
    "portal_pages": (
        "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
    ),
    "geocode_responses": (
        "response_id bigint, query_text string, provider string, requested_at timestamp, "
        "http_status int, body string"
    ),
    "geocode_cache": (
        "query_text string, provider string, latitude double, longitude double, cached_at timestamp"
    ),
    "match_reviews": (
        "review_id bigint, reviewed_at timestamp, facility_name string, facility_state string, "
        "primary_fuel string, accreditation_code string, power_station_name string, "
        "station_state string, fuel_source_s string, same_site boolean"
    ),
    "state_codes": (
        "state string, state_number int, state_name string, min_latitude double, "
        "max_latitude double, min_longitude double, max_longitude double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the file or directory ``<data_dir>/<name>.parquet``."""
    schema = SCHEMAS[name]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named input table's schema."""
    return spark.range(0).to(StructType.fromDDL(SCHEMAS[name]))


def default_state_codes(spark: SparkSession) -> DataFrame:
    """Build a ``state_codes`` table with state numbers, names and null bounding boxes."""
    name_map = F.create_map(
        *[F.lit(text) for pair in STATE_NAMES.items() for text in pair]
    )
    states_df = spark.range(1).select(
        F.posexplode(name_map).alias("index", "state", "state_name")
    )
    numbered_df = states_df.withColumn("state_number", F.col("index") + 1)
    return numbered_df.to(StructType.fromDDL(SCHEMAS["state_codes"]))
