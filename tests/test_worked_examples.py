"""Tests on small inputs with hand-calculated expected results."""

from gridledger.columns import EMISSIONS, MWH
from gridledger.operators import (
    analytics,
    facts,
    gazetteer,
    indicators,
    panel,
    register_changes,
)
from gridledger.periods import YearRange
from tests.builders import (
    utc_datetime,
    facilities,
    make_df,
    make_primary_response,
    raw,
    stations,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_parse_responses_requires_valid_json_and_ignores_extra_values(spark):
    result_json = '{"lat": "1", "lon": 2}'
    valid_point = (1.0, 2.0)
    null_point = (None, None)
    cases = [
        ("fallback", f' [{result_json}, {{"n": 1, "n": 2}}, 7] ', valid_point),
        ("fallback", f'[{result_json}], "end of body"]', null_point),
        ("fallback", f"[{result_json}] x", null_point),
        ("fallback", f"[{result_json}, {{'n': 1}}]", null_point),
        ("fallback", f"[{result_json}, NaN]", null_point),
        ("fallback", f'[{result_json}, "line\nbreak"]', null_point),
        ("fallback", f"[{result_json}", null_point),
        ("fallback", result_json, null_point),
        ("fallback", '[{"LAT": "1", "lon": "2"}]', null_point),
        (
            "primary",
            make_primary_response(1, "2e0")[:-1] + ', "x": 1, "x": 2}',
            valid_point,
        ),
        ("primary", make_primary_response('"1"', 2), null_point),
        ("primary", make_primary_response(1, "1e999"), null_point),
        ("primary", make_primary_response(1, 2, "ok"), null_point),
    ]
    responses = [{"provider": provider, "body": body} for provider, body, _ in cases]
    parsed_df = gazetteer.parse_responses(raw(spark, "geocode_responses", *responses))
    points = [
        row[1:]
        for row in collect_sorted_rows(
            parsed_df, "response_id", "latitude", "longitude"
        )
    ]
    assert points == [point for *_, point in cases]


def test_cumulative_capacity_starts_at_first_station_and_counts_distinct_names(spark):
    def make_station(name, year, megawatts, **overrides):
        return {
            "power_station_name": name,
            "accreditation_start_date": f"31/12/{year}",
            "installed_capacity": megawatts,
            **overrides,
        }

    register_df = stations(
        spark,
        make_station("A", 2016, "5"),
        make_station("A", 2018, "2"),
        make_station("B", 2019, None),
        make_station("C", 2010, "9", suspension_status="Suspended"),
    )
    capacity_df = panel.cumulative_capacity(register_df, YearRange(2014, 2019))
    assert collect_sorted_rows(
        capacity_df,
        "reporting_year_end",
        panel.STATION_COUNT_COLUMN,
        panel.CAPACITY_COLUMN,
    ) == [
        (2016, 1, 5),
        (2017, 1, 5),
        (2018, 1, 7),
        (2019, 2, 7),
    ]


def test_indicators_keep_first_value_and_interpolate_interior_gaps(spark):
    measure_name = "total_businesses_count"
    measures_df = make_df(
        spark,
        "measure_row_id bigint, abs_reference_year int, value double, state string, "
        "measure_code string, measure_name string",
        [
            (*row, "SA", "X", measure_name)
            for row in [(2, 2016, 99.0), (1, 2016, 10.0), (1, 2019, 40.0)]
        ],
    )
    pivoted_df = indicators.pivot_measures(measures_df)
    assert collect_sorted_rows(pivoted_df, measure_name, "business_exits_count") == [
        (10, None),
        (40, None),
    ]
    filled_df = indicators.fill_gaps(
        measures_df.filter("measure_row_id = 1"), YearRange(2014, 2019)
    )
    assert collect_sorted_rows(filled_df, "value", "origin") == [
        (None, "missing"),
        (10, "observed"),
        (20, "interpolated"),
        (30, "interpolated"),
        (40, "observed"),
    ]


def test_companies_with_equal_emissions_share_a_rank(spark):
    tonnes = {"a": "10", "b": "20", "c": "20", "d": "50"}
    df = facilities(
        spark, *[{"reporting_entity": key, EMISSIONS: tonnes[key]} for key in tonnes]
    )
    ranked_df = analytics.rank_companies_by_emissions(df)
    assert_same_rows(
        collect_sorted_rows(
            ranked_df, "reporting_entity_key", "emissions_rank", "emissions_share"
        ),
        [("a", 4, 0.1), ("b", 2, 0.2), ("c", 2, 0.2), ("d", 1, 0.5)],
    )


def test_emissions_change_decomposes_into_output_mix_and_intensity(spark):
    rows = [
        (2020, "Coal", "100", "100"),
        (2021, "Coal", "150", "120"),
        (2021, "Wind", "50", "0"),
    ]
    columns = ("reporting_year_start", "primary_fuel", MWH, EMISSIONS)
    df = facilities(spark, *[dict(zip(columns, row)) for row in rows])
    assert collect_sorted_rows(analytics.decompose_emissions_change(df)) == [
        ("NSW", 2022, 20, 100, -50, -30)
    ]


def test_status_history_adds_version_only_on_change(spark):
    station = {"accreditation_code": "A", "installed_capacity": "5"}
    updates_df = raw(
        spark,
        "station_updates",
        station | {"changed_at": utc_datetime(2026, 3), "withdrawn": True},
        station
        | {"changed_at": utc_datetime(2026, 1), "suspension_status": " UNSUSPENDED"},
        station | {"changed_at": utc_datetime(2026, 2), "installed_capacity": "8"},
    )
    history_df = register_changes.build_status_history(
        raw(spark, "station_register", station), updates_df
    )
    assert_same_rows(
        history_df.collect(),
        [
            ("A", 1, "unsuspended", 5.0, None, utc_datetime(2026, 2)),
            ("A", 2, "unsuspended", 8.0, utc_datetime(2026, 2), utc_datetime(2026, 3)),
            ("A", 3, "withdrawn", None, utc_datetime(2026, 3), None),
        ],
    )


def test_facility_location_is_mean_of_non_null_coordinates(spark):
    geocoded_df = make_df(
        spark,
        "latitude double, longitude double, matched_accreditation_code string, "
        "matched_is_renewable_power_station boolean, facility_match_status string, "
        "facility_match_method string, facility_name_key string, state string",
        [
            (-30.0, 150.0, "A", True, "matched"),
            (-32.0, 151.0, None, False, "unmatched"),
            (),
        ],
    )
    summary_df = facts.aggregate_facility_locations(geocoded_df)
    assert collect_sorted_rows(summary_df, *geocoded_df.columns[:5]) == [
        (-31, 150.5, "A", True, "unmatched")
    ]
