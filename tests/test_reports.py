"""Example-based tests for the review verdict, company emissions, capacity and location reports."""

from datetime import date

from gridledger.columns import EMISSIONS, MWH
from gridledger.operators import (
    analytics,
    geocoding,
    matching,
    register_changes,
    reviews,
)
from tests.builders import utc_datetime, facilities, raw, stations
from tests.support import collect_sorted_rows


def test_verdicts_confirm_remove_replace_and_add_links(spark):
    def make_review(name, code, same_site, month=1):
        return {
            "facility_name": name,
            "facility_state": " nsw",
            "accreditation_code": code,
            "primary_fuel": "Solar",
            "same_site": same_site,
            "reviewed_at": utc_datetime(2026, month),
        }

    register = stations(
        spark,
        *[{"power_station_name": name, "accreditation_code": name} for name in "ABCD"],
        {"accreditation_code": "OLD"},
        {"accreditation_code": "NEW", "accreditation_start_date": "1/1/2030"},
    )
    verdicts = reviews.get_latest_verdicts(
        raw(
            spark,
            "match_reviews",
            make_review("b", "B", False),
            make_review("B", "B", True, 2),
            make_review("B", "B", None, 3),
            make_review("C", "C", False),
            make_review("C", "not in the register", True),
            make_review("D", "D", False),
            make_review("D", "OLD", True),
            make_review("E", "OLD", True),
            make_review("F", "NEW", True),
        )
    )
    facilities_df = facilities(spark, *[{"facility_name": name} for name in "ABCDEF"])
    links = matching.link_facilities(facilities_df, matching.station_index(register))
    reviewed_links = reviews.apply_verdicts(links, verdicts, register)
    assert collect_sorted_rows(
        reviewed_links, "report_id", "decision", "final_accreditation_code"
    ) == [
        (1, "automatic", "A"),
        (2, "confirmed", "B"),
        (3, "removed", None),
        (4, "replaced", "OLD"),
        (5, "added", "OLD"),
        (6, "unlinked", None),
    ]


def test_verdict_does_not_apply_to_same_name_with_different_fuel(spark):
    register = stations(spark, {"accreditation_code": "W", "fuel_source_s": "Wind"})
    verdicts = reviews.get_latest_verdicts(
        raw(
            spark,
            "match_reviews",
            {
                "facility_name": "Depot",
                "facility_state": "NSW",
                "primary_fuel": " WIND",
                "accreditation_code": "W",
                "same_site": True,
            },
        )
    )
    depots = [
        {"facility_name": "Depot", "primary_fuel": fuel} for fuel in ("Wind", "Solar")
    ]
    links = matching.link_facilities(
        facilities(spark, *depots), matching.station_index(register)
    )
    reviewed_links = reviews.apply_verdicts(links, verdicts, register)
    assert collect_sorted_rows(
        reviewed_links, "report_id", "final_accreditation_code"
    ) == [(1, "W"), (2, None)]


def test_sale_requires_seller_and_matching_plant_when_name_is_shared(spark):
    def make_report(year, company, name, fuel, mwh):
        return {
            "reporting_year_start": year,
            "reporting_entity": company,
            "facility_name": name,
            "primary_fuel": fuel,
            MWH: mwh,
            EMISSIONS: "1",
        }

    facilities_df = facilities(
        spark,
        *[
            make_report(year, "stays", name, "Gas", "50")
            for year in (2022, 2023)
            for name in "XY"
        ],
        make_report(2023, "joins", "X", "Gas", "50"),
        make_report(2022, "sells", "Y", "Gas", "100"),
        make_report(2023, "buys", "Y", "Gas", "120"),
        make_report(2022, "shuts", "Y", "Gas", "7"),
        make_report(2023, "builds", "Y", "Gas", "5000"),
        make_report(2023, "burns oil", "Y", "Diesel", "7"),
    )
    bridge = analytics.build_company_emissions_bridge(facilities_df).filter(
        "reporting_year_end = 2024"
    )
    assert collect_sorted_rows(
        bridge, "reporting_entity_key", "acquired", "divested", "opened", "closed"
    ) == [
        ("builds", 0, 0, 1, 0),
        ("burns oil", 0, 0, 1, 0),
        ("buys", 1, 0, 0, 0),
        ("joins", 0, 0, 1, 0),
        ("sells", 0, -1, 0, 0),
        ("shuts", 0, 0, 0, -1),
        ("stays", 0, 0, 0, 0),
    ]


def test_sale_counts_as_emissions_transfer_not_reduction(spark):
    def make_report(year, company, name, tonnes):
        return {
            "reporting_year_start": year,
            "reporting_entity": company,
            "facility_name": name,
            EMISSIONS: tonnes,
        }

    facilities_df = facilities(
        spark,
        make_report(2022, "a", "Kept", "10"),
        make_report(2023, "a", "Kept", "12"),
        make_report(2022, "a", "Unstated", "-"),
        make_report(2023, "a", "Unstated", "1"),
        make_report(2022, "a", "Sold", "100"),
        make_report(2023, "b", "Sold", "90"),
        make_report(2022, "a", "Shut", "7"),
        make_report(2023, "b", "Built", "5"),
    )
    bridge = analytics.build_company_emissions_bridge(facilities_df).filter(
        "reporting_year_end = 2024"
    )
    assert collect_sorted_rows(bridge.drop("reporting_year_end")) == [
        ("a", 117, 3, 0, -100, 0, -7, 13),
        ("b", 0, 0, 90, 0, 5, 0, 95),
    ]


def test_monthly_capacity_tracks_station_moves_between_states_in_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Australia/Sydney"})
    station = {"accreditation_code": "A", "installed_capacity": "5"}
    updates = raw(
        spark,
        "station_updates",
        station
        | {
            "changed_at": utc_datetime(2026, 1, 31, 23),
            "state": "VIC",
            "installed_capacity": "8",
        },
        station
        | {"changed_at": utc_datetime(2026, 1, 2), "suspension_status": "Suspended"},
        station | {"changed_at": utc_datetime(2026, 4), "withdrawn": True},
    )
    monthly_capacity = register_changes.compute_monthly_capacity(
        raw(spark, "station_register", station), updates
    )
    assert collect_sorted_rows(monthly_capacity) == [
        ("NSW", None, 1, 5.0),
        *[("NSW", date(2026, month, 1), 0, 0.0) for month in (1, 2, 3, 4)],
        *[("VIC", date(2026, month, 1), 1, 8.0) for month in (1, 2, 3)],
        ("VIC", date(2026, 4, 1), 0, 0.0),
    ]


def test_out_of_state_geocode_falls_back_to_next_address(spark):
    states = raw(
        spark,
        "state_codes",
        {
            "state": "NSW",
            "state_name": "New South Wales",
            "min_latitude": -38.0,
            "max_latitude": -28.0,
            "min_longitude": 141.0,
            "max_longitude": 154.0,
        },
    )
    cache = raw(
        spark,
        "geocode_cache",
        {
            "query_text": "Mill, New South Wales, Australia",
            "latitude": 51.0,
            "longitude": -3.0,
        },
        {"query_text": "mill, Australia", "latitude": -28.0, "longitude": 150.0},
    )
    queries = geocoding.address_queries(
        facilities(spark, {"facility_name": "Mill"}), states
    )
    geocoded = geocoding.resolve_within_state(queries, cache, states)
    assert collect_sorted_rows(geocoded, "query_rank", "latitude", "stray_answers") == [
        (3, -28.0, 1)
    ]
