"""The gazetteer: a geocoding cache with one result, hit or miss, for every queried address.

This module does not call any provider. A client requests the pending addresses and logs the
responses, and these functions convert that log into cache entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.columns import COORDINATE_COLUMNS
from gridledger.functions.numbers import parse_decimal
from gridledger.primitives.joins import lookup_join

PRIMARY_PROVIDER = "primary"
FALLBACK_PROVIDER = "fallback"

# JSON paths to the latitude and longitude of each provider's first result.
_PRIMARY_LOCATION_PATH = "$.results[0].geometry.location"
_FALLBACK_PATHS = ("$[0].lat", "$[0].lon")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response ``body`` with ``latitude`` and ``longitude``, both null for a miss.

    Failed requests, malformed JSON, empty results and results with only one coordinate are all
    misses. Other fields may contain anything, including duplicate keys.
    """

    def extract_field(path: str) -> Column:
        return F.get_json_object("body", path)

    # The primary provider must return JSON numbers, and only those are parsed as doubles. Checking
    # the latitude path ensures that the location is an object rather than a JSON-encoded string.
    location = F.from_json(
        extract_field(_PRIMARY_LOCATION_PATH), "lat double, lng double"
    )
    has_location = (extract_field("$.status") == "OK") & extract_field(
        f"{_PRIMARY_LOCATION_PATH}.lat"
    ).isNotNull()
    raw_schema = "struct<latitude: string, longitude: string>"
    raw_coordinates = F.when(
        (F.col("provider") == PRIMARY_PROVIDER) & has_location,
        location.cast(raw_schema),
    ).when(
        F.col("provider") == FALLBACK_PROVIDER,
        F.struct(*map(extract_field, _FALLBACK_PATHS)).cast(raw_schema),
    )
    # Both providers return coordinates in a JSON object, so skip parsing bodies without one.
    body = F.col("body")
    is_valid_response = (
        (F.col("http_status") == 200) & body.contains("{") & _is_valid_json(body)
    )
    has_coordinates = F.isnotnull("latitude") & F.isnotnull("longitude")
    return (
        responses.withColumn("stated", F.when(is_valid_response, raw_coordinates))
        .withColumns(
            {name: parse_decimal(F.col("stated")[name]) for name in COORDINATE_COLUMNS}
        )
        .withColumns(
            {name: F.when(has_coordinates, F.col(name)) for name in COORDINATE_COLUMNS}
        )
        .drop("body", "stated")
    )


def _is_valid_json(text: Column) -> Column:
    """Check whether a string is a single valid JSON value with no trailing content.

    Spark stops parsing after the first value. To detect trailing content, wrap the string in an
    array followed by a sentinel, and check that the sentinel is parsed as the second element. The
    sentinel is the string's own hash, which the string cannot contain.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return (
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )


def build_new_cache_entries(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one cache entry for each logged address that is not yet cached.

    Hits are prioritised by provider (primary first), then by earliest request. An address with no
    hits is cached as a miss so that it is not requested again. Responses for already cached
    addresses are not parsed.
    """
    logged_responses = responses.dropna(subset="query_text")
    cached_queries = cache.select("query_text")
    parsed = parse_responses(
        lookup_join(logged_responses, cached_queries, ["query_text"], "anti")
    )
    priority = F.struct(
        F.col("provider") != PRIMARY_PROVIDER, "requested_at", "response_id"
    )
    best_hit = F.min_by(
        F.struct("provider", *COORDINATE_COLUMNS),
        F.when(F.isnotnull("latitude"), priority),
    )
    entries = parsed.groupBy("query_text").agg(
        best_hit.alias("best"), F.max("requested_at").alias("cached_at")
    )
    return entries.select(
        "query_text", "best.*", "cached_at", F.lit(True).alias("is_new")
    )


def find_failed_addresses(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Return uncached addresses whose requests all failed, which a merge would cache as misses."""
    request_stats = (
        responses.dropna(subset="query_text")
        .groupBy("query_text")
        .agg(
            F.count_distinct("response_id").alias("failed_calls"),
            F.max("requested_at").alias("last_failed_at"),
            F.count_if(F.col("http_status") == 200).alias("answers"),
        )
    )
    return (
        request_stats.filter(F.col("answers") == 0)
        .drop("answers")
        .join(cache, "query_text", "anti")
    )


def mark_as_cached(cache: DataFrame) -> DataFrame:
    """Flag cache entries as pre-existing rather than new from the response log."""
    return cache.withColumn("is_new", F.lit(False))


def merge_cache(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Append new entries from the response log to the cache, never overwriting existing ones."""
    return mark_as_cached(cache).unionByName(build_new_cache_entries(cache, responses))
