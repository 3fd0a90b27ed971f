"""Facility geocoding and spatial queries."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import gazetteer, geocoding, spatial
from gridledger.plans.geocoding import PENDING_TABLE, refresh_cache
from gridledger.plans.ledger import Ledger
from gridledger.sources.tables import read_table
from gridledger.storage.scratch import materialize
from gridledger.storage.workspace import Workspace


def geocode_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked address queries used to geocode each distinct facility."""
    return Ledger(spark, data_dir).address_queries


def geocode_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged provider response into coordinates or a miss."""
    parsed_df = gazetteer.parse_responses(
        read_table(spark, data_dir, "geocode_responses")
    )
    return parsed_df.drop("http_status").distinct()


def geocode_pending_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the addresses that may still need a provider request."""
    ledger = Ledger(spark, data_dir)
    pending_df = geocoding.pending_queries(
        ledger.address_queries, ledger.raw("geocode_cache")
    )
    return Workspace.temporary(spark).table(PENDING_TABLE).replace(pending_df)


def geocode_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses to retry so that a provider outage is not cached as a miss."""
    ledger = Ledger(spark, data_dir)
    failed_df = gazetteer.find_failed_addresses(
        ledger.raw("geocode_cache"), ledger.raw("geocode_responses")
    )
    return geocoding.build_retry_queue(
        ledger.address_queries, ledger.gazetteer, materialize(failed_df)
    )


def geocode_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the response log into the cache twice to exercise idempotency, and return the cache."""
    workspace = Workspace.temporary(spark)
    cache_df = read_table(spark, data_dir, "geocode_cache")
    responses_df = read_table(spark, data_dir, "geocode_responses")
    refresh_cache(workspace, cache_df, responses_df)
    return refresh_cache(workspace, cache_df, responses_df)


def geocode_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each distinct facility using its best-ranked address that any provider resolved."""
    return Ledger(spark, data_dir).locations


def geocode_matched_name_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each facility-year, trying the name of its confirmed station match first."""
    ledger = Ledger(spark, data_dir)
    states_df = ledger.raw("state_codes")
    return geocoding.geocode_by_station_first(ledger.links, states_df, ledger.gazetteer)


def geocode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the miss rate and the row counts before and after coordinates are joined."""
    ledger = Ledger(spark, data_dir)
    locations_df = materialize(ledger.locations)
    geocoded_df = geocoding.attach_coordinates(ledger.facilities, locations_df)
    return geocoding.audit_geocoding(ledger.facilities, locations_df, geocoded_df)


def geocode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten facilities that could not be geocoded."""
    return geocoding.get_first_unlocated_facilities(Ledger(spark, data_dir).locations)


def geocode_out_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities whose coordinates fall outside their own state."""
    ledger = Ledger(spark, data_dir)
    return geocoding.find_out_of_state_facilities(
        ledger.locations, ledger.raw("state_codes")
    )


def geocode_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each distinct facility, ignoring results outside its own state."""
    return Ledger(spark, data_dir).locations_within_state


def geocode_shared_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates shared by differently named facilities. These are often not real sites."""
    ledger = Ledger(spark, data_dir)
    return spatial.shared_points(ledger.facilities, ledger.locations)


def emissions_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate generation and emissions by period and half-degree grid cell."""
    ledger = Ledger(spark, data_dir)
    return spatial.emissions_grid(ledger.facilities, ledger.locations)


def nearest_renewable(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fossil-fuel facility, find the nearest facility with a confirmed renewable station."""
    ledger = Ledger(spark, data_dir)
    return spatial.nearest_renewable(ledger.links, ledger.locations)


def emissions_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and emissions of the other facilities within 5 km of each facility."""
    ledger = Ledger(spark, data_dir)
    return spatial.neighbourhood_emissions(ledger.facilities, ledger.locations)


def generation_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into hubs: connected components whose edges span at most 2 km."""
    ledger = Ledger(spark, data_dir)
    return spatial.generation_hubs(ledger.facilities, ledger.locations)
