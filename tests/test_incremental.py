"""Tests that incremental loads are order-independent, idempotent and rewrite only affected data."""

from pyspark.sql import functions as F

from gridledger.columns import EMISSIONS
from gridledger.operators import cleaning, matching, register_changes
from gridledger.operators.geocoding import address_queries
from gridledger.plans import facility_loads, geocoding, register_loads
from gridledger.plans.ledger import Ledger
from gridledger.sources.tables import default_state_codes
from tests.builders import utc_datetime, facilities, make_primary_response, raw
from tests.support import collect_sorted_rows


def test_reload_rewrites_only_partitions_with_new_rows(spark, workspace):
    facilities_df = facilities(
        spark,
        {"reporting_year_start": 2015, "landed_at": utc_datetime(2017)},
        {"reporting_year_start": 2016, "landed_at": utc_datetime(2018)},
        {"reporting_year_start": 2016, "landed_at": utc_datetime(2023)},
    )
    files_before = set(
        facility_loads.load_periods(
            workspace, facilities_df.filter("report_id < 3")
        ).inputFiles()
    )
    stored = facility_loads.load_periods(
        workspace, facilities_df, since=utc_datetime(2023)
    )
    assert collect_sorted_rows(stored, "report_id") == [(1,), (2,), (3,)]
    assert files_before & set(stored.inputFiles()) == {
        path for path in files_before if "=2015" in path
    }

    unchanged = facility_loads.load_periods(
        workspace, facilities_df, since=utc_datetime(2030)
    )
    assert set(unchanged.inputFiles()) == set(stored.inputFiles())


def test_merge_restatements_handles_out_of_order_and_overlapping_batches(
    spark, workspace
):
    facilities_df = facilities(
        spark,
        {"landed_at": utc_datetime(2023), EMISSIONS: None},
        {"landed_at": utc_datetime(2022), EMISSIONS: "7"},
        {"landed_at": utc_datetime(2022), EMISSIONS: "7"},
        {"facility_name": "Birch Dam", EMISSIONS: "9"},
        {"reporting_entity": " "},
    )
    for report_ids in ([5], [1, 4], [1, 2, 5], [2, 3]):
        current = facility_loads.merge_restatements(
            workspace, facilities_df.filter(F.col("report_id").isin(report_ids))
        )
    assert collect_sorted_rows(current, "report_id", EMISSIONS, "version_count") == [
        (1, None, 3),
        (4, 9.0, 1),
    ]
    assert collect_sorted_rows(
        workspace.table(facility_loads.UNKEYED_LINES_TABLE).read(), "report_id"
    ) == [(5,)]


def test_dimension_merge_keeps_facility_ids_stable_and_ignores_stale_years(
    spark, workspace
):
    facilities_df = facilities(
        spark,
        {"facility_name": "Mill", "grid": "current"},
        {"facility_name": "MILL", "grid": "outdated", "reporting_year_start": 2015},
        {"facility_name": "Dam", "grid": "added"},
    )
    for batch_filter in ("report_id = 1", "report_id > 1", "true"):
        dimension = facility_loads.merge_facility_dimension(
            workspace, facilities_df.filter(batch_filter)
        )
    assert collect_sorted_rows(dimension, "facility_id", "grid") == [
        (1, "current"),
        (2, "added"),
    ]


def test_late_arriving_stale_update_does_not_undo_withdrawal(spark, workspace):
    register = raw(spark, "station_register", {"accreditation_code": "A"}, {})
    updates = raw(
        spark,
        "station_updates",
        {
            "accreditation_code": "A",
            "changed_at": utc_datetime(2026, 5),
            "withdrawn": True,
        },
        {"accreditation_code": "A", "changed_at": utc_datetime(2026, 2)},
        {"accreditation_code": "A", "changed_at": utc_datetime(2026, 8)},
        {},
    )
    register_loads.store_register(workspace, register)

    def merge_and_collect_active(*update_ids):
        batch = updates.filter(F.col("update_id").isin(*update_ids))
        merged = register_loads.merge_register_updates(workspace, batch.union(batch))
        return collect_sorted_rows(merged, "change_kind", "update_id")

    assert merge_and_collect_active(1, 4) == []
    assert merge_and_collect_active(2, 4) == []
    assert merge_and_collect_active(3) == [("updated", 3)]
    for rejects_table in (
        register_loads.REJECTED_LINES_TABLE,
        register_loads.REJECTED_UPDATES_TABLE,
    ):
        assert workspace.table(rejects_table).read().count() == 1


def test_single_change_rewrites_only_affected_bucket(spark, workspace):
    names = [f"Site {number}" for number in range(100)]
    facilities_df = facilities(spark, *[{"facility_name": name} for name in names])
    register = raw(
        spark,
        "station_register",
        *[{"accreditation_code": name, "power_station_name": name} for name in names],
    )
    index = matching.station_index(cleaning.clean_stations(register))
    register_loads.store_register(workspace, register)
    register_loads.store_links(
        workspace, matching.link_facilities(facilities_df, index)
    )
    facility_loads.merge_facility_dimension(
        workspace, facilities_df.filter("report_id > 1")
    )
    table_names = (
        register_loads.REGISTER_TABLE,
        register_loads.LINKS_TABLE,
        facility_loads.DIMENSION_TABLE,
    )
    files_before = {
        name: set(workspace.versioned_table(name).read().inputFiles())
        for name in table_names
    }

    update = raw(
        spark, "station_updates", {"accreditation_code": names[0], "withdrawn": True}
    )
    assert register_loads.merge_register_updates(workspace, update).count() == 99
    assert collect_sorted_rows(
        register_loads.rematch(workspace, register, update), "report_id"
    ) == [(1,)]
    facility_loads.merge_facility_dimension(
        workspace, facilities_df.filter("report_id = 1")
    )
    for name, old_files in files_before.items():
        stored = workspace.versioned_table(name).read()
        assert stored.count() == 100
        assert (len(old_files), len(old_files & set(stored.inputFiles()))) == (8, 7)


def test_incremental_rematch_equals_full_recompute(spark, workspace, data_dir):
    ledger = Ledger(spark, data_dir)
    register = ledger.raw("station_register")
    updates = ledger.raw("station_updates")
    register_loads.store_links(workspace, ledger.links)
    register_loads.rematch(workspace, register, updates)

    stations = cleaning.clean_stations(
        register_changes.build_updated_register(register, updates)
    )
    recomputed = matching.link_facilities(
        ledger.facilities, matching.station_index(stations)
    )
    stored = workspace.versioned_table(register_loads.LINKS_TABLE).read()
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        recomputed, *stored.columns
    )


def test_cached_miss_is_not_overwritten_by_later_hit(spark, workspace):
    empty_cache = raw(spark, "geocode_cache")
    miss = raw(spark, "geocode_responses", {"query_text": "a"})
    geocoding.refresh_cache(workspace, empty_cache, miss)
    responses = [
        {"query_text": text, "body": make_primary_response(-30, 150.5)} for text in "ab"
    ]
    cache = geocoding.refresh_cache(
        workspace, empty_cache, raw(spark, "geocode_responses", *responses)
    )
    assert collect_sorted_rows(
        cache, "query_text", "provider", "latitude", "longitude"
    ) == [
        ("a", None, None, None),
        ("b", "primary", -30.0, 150.5),
    ]


def test_geocoding_recovers_from_outage_only_when_misses_are_evicted(spark, workspace):
    facilities_df = facilities(
        spark, {"facility_name": "Dam"}, {"facility_name": "Mill"}
    )
    queries = address_queries(facilities_df, default_state_codes(spark))
    dam, mill = (f"{name}, New South Wales, Australia" for name in ("Dam", "Mill"))
    outage = {"query_text": mill, "http_status": 503}
    recovery = {"query_text": mill, "body": make_primary_response(-30, 150)}
    cache_entry = {"query_text": dam, "latitude": -33.0, "longitude": 149.0}

    def geocode_latitudes(cache_entries, responses, **options):
        inputs = raw(spark, "geocode_cache", *cache_entries), raw(
            spark, "geocode_responses", *responses
        )
        geocoded = geocoding.locate_facilities(workspace, queries, *inputs, **options)
        return [
            latitude
            for _, latitude in collect_sorted_rows(
                geocoded, "facility_name", "latitude"
            )
        ]

    assert geocode_latitudes([], [outage]) == [None, None]
    assert collect_sorted_rows(
        workspace.table(geocoding.RETRY_QUEUE_TABLE).read(), "query_text"
    ) == [(mill,)]
    assert geocode_latitudes([cache_entry], [outage, recovery]) == [-33, None]
    assert collect_sorted_rows(workspace.table(geocoding.MISS_RATE_TABLE).read()) == [
        (2, 1, 50)
    ]
    conflicting_entry = cache_entry | {"latitude": 0.0}
    assert geocode_latitudes(
        [conflicting_entry], [outage, recovery], forget_misses=True
    ) == [-33, -30]
    assert collect_sorted_rows(
        workspace.table(geocoding.EVICTED_ADDRESSES_TABLE).read(), "query_text"
    ) == [(mill,)]
