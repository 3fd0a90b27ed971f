"""Tests for site entity resolution across years. All sites and companies are fictional."""

import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import Mock

from gridledger.columns import MWH
from gridledger.operators import identity, matching
from gridledger.operators.geocoding import attach_coordinates
from gridledger.operators.identity import resolve_sites
from tests import builders
from tests.support import collect_sorted_rows

EARLY = range(2014, 2018)
LATE = range(2018, 2022)
ALWAYS = range(2014, 2022)


def make_reports(true_site, years, name, owner, mwh, **overrides):
    """Build one report per year with slightly varying output and the true site in important_notes."""
    return [
        {
            "important_notes": true_site,
            "reporting_year_start": year,
            "facility_name": name,
            "reporting_entity": owner,
            MWH: str(mwh * (1 + year % 3 / 20)),
            **overrides,
        }
        for year in years
    ]


def resolve_site_assignments(spark, reports, location_rows=()):
    """Return a (ground-truth site, resolved site ID) pair for each report."""
    index = matching.station_index(builders.stations(spark))
    links = matching.link_facilities(builders.facilities(spark, *reports), index)
    locations = builders.make_df(
        spark,
        "facility_name string, state string, latitude double, longitude double",
        location_rows,
    )
    assignments = collect_sorted_rows(
        resolve_sites(attach_coordinates(links, locations)), "report_id", "site_id"
    )
    assert [report_id for report_id, _ in assignments] == list(
        range(1, len(reports) + 1)
    )
    return [
        (report["important_notes"], site_id)
        for report, (_, site_id) in zip(reports, assignments)
    ]


def same_site_pairs(labels):
    indices_by_label = defaultdict(list)
    for index, label in enumerate(labels):
        indices_by_label[label].append(index)
    return {
        pair
        for indices in indices_by_label.values()
        for pair in combinations(indices, 2)
    }


def test_resolution_tracks_site_changes_and_separates_same_name_sites(spark):
    reports = [
        *make_reports("renamed", EARLY, "Alder Power Station", "A", 100),
        *make_reports("renamed", LATE, "Alder Energy Project – Stage 2", "A", 110),
        *make_reports("sold", EARLY, "Birch Solar Farm", "B", 500),
        *make_reports("sold", LATE, "Birch Solar Farm Pty Ltd", "C", 520),
        *make_reports("sold and renamed", EARLY, "Cedar Park", "D", 900),
        *make_reports("sold and renamed", LATE, "Sunfield One", "E", 950),
        *make_reports("joint venture", ALWAYS, "Elm Solar Farm", "F", 70),
        *make_reports("joint venture", ALWAYS, "Elm Solar Farm", "G", 70),
        *make_reports("slips", EARLY, "Fir Solar Farm", "H", 40),
        *make_reports("slips", [2018], "Fir Solar Farm", "H", 40, state=None),
        *make_reports("slips", [2019], "Fir Solar Farm", None, 40),
        *make_reports("first roof", ALWAYS, "Rooftop Solar", "I", 10),
        *make_reports("second roof", ALWAYS, "Rooftop Solar", "J", 11),
        *make_reports("second owner's other roof", ALWAYS, "Rooftop Solar", "J", 300),
        *make_reports("sold roof", EARLY, "Rooftop Solar", "K", 2000),
        *make_reports("sold roof", LATE, "Rooftop Solar", "L", 2100),
        *make_reports("stage one", ALWAYS, "Gum Hill Stage 1", "M", 60),
        *make_reports("stage two", LATE, "Gum Hill Stage 2", "M", 65),
        *make_reports("closed", EARLY, "Hazel Park", "N", 80),
        *make_reports("opened far away", LATE, "Ironbark Park", "N", 80),
    ]
    location_rows = [
        ("Cedar Park", "NSW", -33.0, 150.0),
        ("Sunfield One", "NSW", -33.0, 150.0),
        ("Hazel Park", "NSW", -30.0, 145.0),
        ("Ironbark Park", "NSW", -35.0, 149.0),
        ("Elm Solar Farm", "NSW", -32.75, 147.25),
        ("Gum Hill Stage 1", "NSW", -32.75, 147.25),
    ]
    pairs = set(resolve_site_assignments(spark, reports, location_rows))
    assert (
        len(pairs) == len(dict(pairs)) == len({site_id for _, site_id in pairs})
    ), sorted(pairs)


def test_same_name_sites_with_one_owner_get_distinct_ids(spark):
    reports = []
    for site in range(30):
        years = LATE if site == 7 else ALWAYS
        reports += make_reports(
            str(site), years, "Rooftop Solar", "A", 10 * 2000 ** (site / 29)
        )
    pairs = set(resolve_site_assignments(spark, [*reports, reports[0]]))
    assert len(pairs) == len({site_id for _, site_id in pairs}) == 30


def test_pairwise_precision_and_recall_on_random_sites(spark):
    rng = random.Random(4)
    owners = [*["Giant"] * 6, *[f"Company {number}" for number in range(54)]]
    reports = []
    for site in range(400):
        place = "".join(rng.choices("bdfklmnprst", k=8))
        name = rng.choice([*[f"{place} Solar Farm"] * 9, "Rooftop Solar"])
        owner = rng.choice(owners)
        state = rng.choice(["NSW", "VIC", "QLD", "SA"])
        base_mwh = 10 ** rng.uniform(2, 6)
        fuel = rng.choice(["Solar", "Wind", "Diesel"])
        for year in range(
            rng.choice([2014, 2014, 2016, 2019]), rng.choice([2021, 2024, 2024])
        ):
            if rng.random() < 0.05:
                new_names = [
                    f"{place} Energy Project",
                    f"{name} Stage 2",
                    f"{name} - {state}",
                ]
                name = rng.choice(new_names)
            if rng.random() < 0.05:
                owner = rng.choice(owners)
            mwh = base_mwh * rng.uniform(0.85, 1.15)
            reports += make_reports(
                str(site), [year], name, owner, mwh, state=state, primary_fuel=fuel
            )

    true_pairs, predicted_pairs = map(
        same_site_pairs, zip(*resolve_site_assignments(spark, reports))
    )
    assert len(true_pairs & predicted_pairs) / len(predicted_pairs) > 0.98
    assert len(true_pairs & predicted_pairs) / len(true_pairs) > 0.98


def test_name_disambiguation_runs_only_for_groups_with_multiple_values_in_a_year(
    spark, monkeypatch
):
    disambiguation_spy = Mock(wraps=identity._namesakes)
    monkeypatch.setattr(identity, "_namesakes", disambiguation_spy)
    resolve_site_assignments(
        spark,
        [
            *make_reports("alone", ALWAYS, "Alder Solar Farm", "Birch Power", 5000),
            *make_reports("small", EARLY, "Rooftop Solar", "Birch Power", 10),
            *make_reports("large", ALWAYS, "Rooftop Solar", "Birch Power", 900),
        ],
    )
    assert (
        collect_sorted_rows(disambiguation_spy.call_args.args[0], "facility_name_key")
        == [("rooftop solar",)] * 12
    )
