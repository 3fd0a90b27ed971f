"""Facility geocoding by looking up ranked candidate addresses in the gazetteer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.columns import (
    RAW_FACILITY_KEY,
    COORDINATE_COLUMNS,
    get_source_order_columns,
)
from gridledger.functions.addresses import (
    build_in_state_addresses,
    build_ranked_addresses,
)
from gridledger.primitives.grouping import first_per_key
from gridledger.primitives.joins import lookup_join, union_by_name
from gridledger.primitives.ordering import top_rows
from gridledger.primitives.salting import salted_lookup_join, count_rows_per_key
from gridledger.storage.scratch import materialize

_STATION_NAME = "matched_power_station_name"


def distinct_facilities(facility_years: DataFrame) -> DataFrame:
    """Deduplicate facilities by raw name and state so that each is geocoded only once."""
    return (
        facility_years.select(*RAW_FACILITY_KEY)
        .dropna(subset="facility_name")
        .distinct()
    )


def _explode_address_queries(
    sites: DataFrame, states: DataFrame, preferred_name_column: str | None = None
) -> DataFrame:
    """Explode each site into one row per ``query_text``, with a 1-based ``query_rank``."""
    with_state_name = lookup_join(
        sites, states.select("state", "state_name"), ["state"]
    )
    with_state_name = with_state_name.withColumn(
        "state_name", F.coalesce("state_name", "state")
    )
    addresses = build_ranked_addresses(
        "facility_name", "state_name", preferred_name_column
    )
    queries = with_state_name.select(
        "*", F.posexplode(addresses).alias("query_rank", "query_text")
    )
    return queries.withColumn("query_rank", F.col("query_rank") + 1)


def address_queries(facility_years: DataFrame, states: DataFrame) -> DataFrame:
    """Return the candidate addresses for each distinct facility, ranked most specific first."""
    return _explode_address_queries(distinct_facilities(facility_years), states).drop(
        "state_name"
    )


def seed_cache_with_known_locations(
    cache: DataFrame, known_locations: DataFrame, states: DataFrame
) -> DataFrame:
    """Upsert known coordinates into the cache, keyed by each facility's top-ranked address."""
    valid_locations = known_locations.dropna(
        subset=["facility_name", *COORDINATE_COLUMNS]
    )
    top_queries = _explode_address_queries(valid_locations, states).filter(
        F.col("query_rank") == 1
    )
    entries = first_per_key(
        top_queries.select("query_text", *COORDINATE_COLUMNS),
        ["query_text"],
        COORDINATE_COLUMNS,
    )
    entries = entries.withColumns(
        {"provider": F.lit("known"), "cached_at": F.current_timestamp()}
    )
    return union_by_name([cache.join(entries, "query_text", "anti"), entries])


def pending_queries(queries: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the distinct uncached addresses that could still improve a facility's location."""
    entries = cache.select("query_text", F.isnotnull("latitude").alias("is_hit"))
    rank = F.col("query_rank")
    first_hit_rank = F.min(F.when(F.col("is_hit"), rank)).over(
        Window.partitionBy(*RAW_FACILITY_KEY)
    )
    query_status = lookup_join(queries, entries, ["query_text"]).withColumn(
        "first_hit", first_hit_rank
    )
    could_improve = F.isnull("first_hit") | (rank < F.col("first_hit"))
    return (
        query_status.filter(F.isnull("is_hit") & could_improve)
        .groupBy("query_text")
        .agg(F.count("*").alias("facility_count"), F.min(rank).alias("best_rank"))
    )


def build_retry_queue(
    queries: DataFrame, gazetteer: DataFrame, failed_addresses: DataFrame
) -> DataFrame:
    """Return the addresses whose requests all failed and that could still improve a location."""
    completed_entries = lookup_join(gazetteer, failed_addresses, ["query_text"], "anti")
    affected_facilities = lookup_join(
        queries, failed_addresses, ["query_text"], "semi"
    ).select(*RAW_FACILITY_KEY)
    affected_queries = lookup_join(
        queries, affected_facilities, RAW_FACILITY_KEY, "semi"
    )
    return pending_queries(affected_queries, completed_entries).join(
        failed_addresses, "query_text"
    )


def _get_geocode_hits(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.filter(F.isnotnull("latitude")).select(
        "query_text", "provider", *COORDINATE_COLUMNS
    )


def _select_best_results(
    results: DataFrame, is_usable: Column, *aggregates: Column
) -> DataFrame:
    rank = F.when(is_usable, F.col("query_rank"))
    best_result = F.min_by(
        F.struct("query_rank", "provider", *COORDINATE_COLUMNS), rank
    ).alias("best")
    resolved = results.groupBy(*RAW_FACILITY_KEY).agg(best_result, *aggregates)
    aggregate_columns = resolved.drop(*RAW_FACILITY_KEY, "best").columns
    return resolved.select(*RAW_FACILITY_KEY, "best.*", *aggregate_columns)


def resolve_locations(queries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the best-ranked geocoding hit for each facility, or nulls if there is none.

    Selection depends only on the address rank, regardless of provider.
    """
    return _select_best_results(
        lookup_join(queries, _get_geocode_hits(gazetteer), ["query_text"]),
        F.isnotnull("latitude"),
    )


def resolve_within_state(
    queries: DataFrame, gazetteer: DataFrame, states: DataFrame
) -> DataFrame:
    """Resolve like :func:`resolve_locations`, but skip hits outside the state's bounding box.

    ``stray_answers`` counts the skipped hits. Any hit is accepted if the state is unknown.
    """
    results = lookup_join(
        lookup_join(queries, _get_geocode_hits(gazetteer), ["query_text"]),
        states,
        ["state"],
    )
    is_hit = F.isnotnull("latitude")
    is_plausible = F.isnull("min_latitude") | F.coalesce(
        _is_in_bounding_box(), F.lit(False)
    )
    out_of_state_count = F.count_if(is_hit & ~is_plausible).alias("stray_answers")
    return _select_best_results(results, is_hit & is_plausible, out_of_state_count)


def attach_coordinates(
    facility_years: DataFrame,
    locations: DataFrame,
    spellings: DataFrame | None = None,
    *,
    salted: bool = True,
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` to every facility-year, null where it is not geocoded.

    If the input is the result of upstream joins, pass its pre-join names and states as
    ``spellings`` so that hot key detection does not recompute those joins. Set ``salted=False``
    when each name occurs only a few times.
    """
    coordinates = locations.select(*RAW_FACILITY_KEY, *COORDINATE_COLUMNS)
    if not salted:
        return lookup_join(facility_years, coordinates, RAW_FACILITY_KEY)
    row_id_columns = get_source_order_columns(facility_years)
    key_counts = None if spellings is None else count_rows_per_key(spellings)
    return salted_lookup_join(
        facility_years, coordinates, RAW_FACILITY_KEY, row_id_columns, census=key_counts
    )


def geocode_by_station_first(
    links: DataFrame, states: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Geocode linked facility-years, trying the confirmed station name before the facility name."""
    site_key = [*RAW_FACILITY_KEY, _STATION_NAME]
    row_id_columns = get_source_order_columns(links)
    df = materialize(links.select(*row_id_columns, *site_key))
    queries = _explode_address_queries(
        df.select(*site_key).distinct(), states, _STATION_NAME
    )
    is_station_query = F.col("query_text").isin(
        build_in_state_addresses(_STATION_NAME, "state_name")
    )
    name_used = (
        F.when(is_station_query, "station").otherwise("facility").alias("name_used")
    )
    hits = lookup_join(
        queries, _get_geocode_hits(gazetteer), ["query_text"], "inner"
    ).select(*site_key, "query_rank", name_used, "query_text", *COORDINATE_COLUMNS)
    best_hits = first_per_key(hits, site_key, ["query_rank"])
    return salted_lookup_join(df, best_hits, site_key, row_id_columns).drop(
        *site_key, "query_rank"
    )


def compute_miss_rate(locations: DataFrame) -> DataFrame:
    """Return the facility count, and the count and percentage of those without coordinates."""
    facility_count = F.count("*")
    missing_count = F.count_if(F.isnull("latitude"))
    return locations.select(
        facility_count.alias("facility_count"),
        missing_count.alias("missing_facilities"),
        F.try_divide(100 * missing_count, facility_count).alias("missing_pct"),
    )


def audit_geocoding(
    before: DataFrame, locations: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the miss rate and the facility-year counts before and after adding coordinates."""
    row_count = F.count("*")
    missing_count = F.count_if(F.isnull("latitude"))
    metrics = union_by_name(
        [
            compute_miss_rate(locations),
            before.select(row_count.alias("rows_before")),
            after.select(
                row_count.alias("rows_after"),
                missing_count.alias("rows_without_latitude"),
            ),
        ]
    )
    return metrics.select(*[F.max(name).alias(name) for name in metrics.columns])


def find_unlocated_facilities(locations: DataFrame) -> DataFrame:
    """Return the facilities that could not be geocoded."""
    return locations.filter(F.isnull("latitude")).select(*RAW_FACILITY_KEY)


def get_first_unlocated_facilities(locations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` facilities that could not be geocoded, by state and name."""
    return top_rows(
        find_unlocated_facilities(locations), ["state", "facility_name"], limit
    )


def _is_in_bounding_box() -> Column:
    return F.col("latitude").between(F.col("min_latitude"), F.col("max_latitude")) & (
        F.col("longitude").between(F.col("min_longitude"), F.col("max_longitude"))
    )


def find_out_of_state_facilities(locations: DataFrame, states: DataFrame) -> DataFrame:
    """Find facilities outside their own state's bounding box, and list the states they fall in."""
    geocoded = locations.filter(F.isnotnull("latitude") & F.isnotnull("longitude"))
    out_of_state = (
        geocoded.join(states, "state")
        .filter(~_is_in_bounding_box())
        .select(*locations.columns)
    )

    # Bin by degree of latitude so each point is only tested against the boxes overlapping its bin.
    latitude_bins = F.sequence(F.floor("min_latitude"), F.floor("max_latitude"))
    bounding_boxes = states.withColumnRenamed("state", "box").withColumn(
        "degree", F.explode(latitude_bins)
    )
    containing_states = F.nullif(
        F.array_join(F.sort_array(F.collect_list("box")), ","), F.lit("")
    )
    return (
        out_of_state.join(
            bounding_boxes,
            (F.floor("latitude") == F.col("degree")) & _is_in_bounding_box(),
            "left",
        )
        .groupBy(*locations.columns)
        .agg(containing_states.alias("found_in"))
    )
