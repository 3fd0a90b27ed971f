"""Tests for the facility-to-station matching rules."""

from statistics import mean

import pytest

from gridledger.operators import matching
from tests import builders
from tests.support import collect_sorted_rows

EXACT, CANONICAL, CORE = (tier.method for tier in matching.MATCH_TIERS)
CAPACITY = "installed_capacity"

# Each case is (facility, candidate stations, expected (method, status, candidate index)).
# By default, both sides are solar and named "Alder Solar Farm", and the period ends in 2021.
CASES = {
    "an unsuspended station beats a larger one": (
        {},
        [{CAPACITY: "100", "suspension_status": "Suspended"}, {CAPACITY: "5"}],
        (EXACT, matching.MATCHED, 1),
    ),
    "any capacity beats none": (
        {},
        [{CAPACITY: "-"}, {CAPACITY: "-1"}],
        (EXACT, matching.MATCHED, 1),
    ),
    "source order breaks a full tie": ({}, [{}, {}], (EXACT, matching.MATCHED, 0)),
    "a rejected candidate is not replaced": (
        {},
        [{"fuel_source_s": "Wind", CAPACITY: "100"}, {CAPACITY: "5"}],
        (EXACT, matching.FUEL_MISMATCH, 0),
    ),
    "the fuel is checked before the year": (
        {},
        [{"fuel_source_s": "Wind", "accreditation_start_date": "1/1/2030"}],
        (EXACT, matching.FUEL_MISMATCH, 0),
    ),
    "the whole end year counts": (
        {},
        [{"accreditation_start_date": "31/12/2021"}],
        (EXACT, matching.MATCHED, 0),
    ),
    "a later start is rejected": (
        {},
        [{"accreditation_start_date": "1/1/2022"}],
        (EXACT, matching.FUTURE_ACCREDITATION, 0),
    ),
    "a stricter tier wins": (
        {},
        [
            {"power_station_name": "Alder"},
            {"power_station_name": "Alder Solar Farm Pty Ltd"},
        ],
        (CANONICAL, matching.MATCHED, 1),
    ),
    "the core tier only sees the same fuel": (
        {},
        [
            {"power_station_name": "Alder", "fuel_source_s": "Wind"},
            {"power_station_name": "Alder"},
        ],
        (CORE, matching.MATCHED, 1),
    ),
    "another state never matches": (
        {},
        [{"state": "VIC"}],
        ("unmatched", matching.UNMATCHED, None),
    ),
    "empty cores never match": (
        {"facility_name": "Solar Farm"},
        [{"power_station_name": "Solar Plant"}],
        ("unmatched", matching.UNMATCHED, None),
    ),
    "missing names never match": (
        {"facility_name": None},
        [{"power_station_name": None}],
        ("unmatched", matching.UNMATCHED, None),
    ),
    "fossil fuels are out of scope": (
        {"primary_fuel": "Coal"},
        [{}],
        (matching.OUT_OF_SCOPE, matching.OUT_OF_SCOPE, None),
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Link all cases in one batch, using the case name as the state to keep them isolated."""
    facilities = [
        {"state": case, **facility} for case, (facility, _, _) in CASES.items()
    ]
    stations = [
        {"state": case, "baseline_mwh": str(index), **station}
        for case, (_, candidates, _) in CASES.items()
        for index, station in enumerate(candidates)
    ]
    index = matching.station_index(builders.stations(spark, *stations))
    links = matching.link_facilities(builders.facilities(spark, *facilities), index)
    return collect_sorted_rows(
        links,
        "state",
        matching.METHOD_COLUMN,
        matching.STATUS_COLUMN,
        "candidate_baseline_mwh",
    )


@pytest.mark.parametrize("case", CASES)
def test_linking_rule(outcomes, case):
    assert [row[1:] for row in outcomes if row[0] == case.upper()] == [CASES[case][2]]
