"""Input tables with edge cases: unusual text, ties, nulls, duplicates and a heavily skewed name.

All names, figures and provider responses are synthetic test data, and many are deliberately
malformed.
"""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridledger.columns import QUANTITY_COLUMNS
from gridledger.sources.tables import SCHEMAS
from tests.builders import (
    utc_datetime,
    make_primary_response,
    make_sheet_xml,
    make_workbook,
)

FIRST_ID = 10**12

NAMES = [
    *["Rooftop Solar"] * 12,
    None,
    "",
    " ",
    "???",
    "Solar Farm",
    "Power Station",
    "plant",
    "Mt. Alder Wind Farm",
    "MOUNT ALDER WIND-FARM\xa0",
    "Mt.Alder",
    "Mt Alder",
    "Émt Alder",
    "\N{DESERET SMALL LETTER BEE}mt mt_ mt mt",
    "B&Q Pty Ltd - Solar - NSW",
    "B and Q",
    "Depot - Windsor Road",
    "Depot - Gas\nWorks",
    "Depot\t-\N{EM SPACE}VIC",
    "Alder_Pty",
    "alder",
    "SA Mill Co-generation",
    "Wagga Wagga Solar Farm",
    "Wagga Waga Energy",
    "Waggaa Wagga Plant",
    "Plantation Road LFG",
    'The "Old" Mill, East',
    "Café Über",
    "\N{GRINNING FACE} Park",
    "N/A",
    "\N{FULLWIDTH LATIN SMALL LETTER A} Park",
    "Alder Creek Stage 1",
    "Alder Creek Stage 2",
]
STATES = [
    "NSW",
    "NSW",
    "NSW",
    " nsw\t",
    "VIC",
    "vic\xa0",
    None,
    "",
    " ",
    "N.S.W.",
    "nan",
]
COMPANIES = [
    "Alder Energy",
    " ALDER ENERGY\xa0",
    "Birch, Ash & Co",
    "Éco",
    "",
    " ",
    None,
]
FUELS = [
    "Solar",
    "Solar",
    "solar ",
    "Wind",
    "Wind, Solar",
    "Hydrogen",
    "Waste Coal Mine Gas",
    "Diesel",
    "Coal Seam Gas",
    "Black Coal",
    "Wood",
    " NaN ",
    "",
    None,
]
NUMBERS = [
    "0",
    "0",
    "5",
    "5",
    "18",
    "1,234.5",
    " 250\t",
    "-7",
    "+3",
    "5.",
    ".5",
    "2e3",
    "1E-2",
    "-0",
    "-",
    "",
    " ",
    None,
    "5%",
    "1d",
    "(120)",
    "1 250",
    "0x1p3",
    "inf",
    "nan",
    "1e999",
    ",",
    ".",
    "\xa04",
    "\N{ARABIC-INDIC DIGIT FOUR}",
    "4\n",
]
DATES = [
    "3/04/2015",
    "31/12/2021",
    "1-1-2022",
    " 2019-06-30 ",
    "1/1/1999",
    "1/1/2030",
    "29/02/2020",
    "29/02/2021",
    "12/25/2018",
    "3/4/15",
    "3/4-2015",
    "2015-4-3",
    "1/1/0000",
    "tba",
    "",
    None,
]
SUSPENSION_STATUSES = [
    "Unsuspended",
    "Unsuspended",
    " UNSUSPENDED\xa0",
    "Suspended",
    "",
    None,
]
CODES = [*[f"X{number}" for number in range(40)], *["HOT"] * 15, "x1", "", None]
NOTES = [
    None,
    "",
    " ",
    "N/A",
    "null",
    'say "no"',
    '"',
    "a,b",
    "one\ntwo",
    "one\r\ntwo",
    "end\r",
    "D:\\returns\\",
    '\\"',
    "#1",
    "\tpadded ",
    "long " * 2000,
]
POINTS = [
    (-32.75, 147.25),
    (-32.75, 147.25),
    (-32.76, 147.25),
    (-32.775, 147.25),
    (-32.79, 147.25),
    (-37.5, 141.0),
    (-35.5, 149.0),
    (10.0, 179.999),
    (10.0, -179.999),
    (90.0, 0.0),
    (90.0, 77.0),
    (0.0, 0.0),
    (95.0, 10.0),
    (-20.0, 200.0),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>",
    '[{"lat": "-30.1"}]',
    '[{"lat": "NaN", "lon": "1"}]',
    '[{"LAT": "1", "lon": "1"}]',
    '[{"lat": "1,0", "lon": "1"}]',
    '[{"lat": true, "lon": 1}]',
    '{"lat": "1", "lon": "1"}',
    '[{"lat": "1", "lon": "1"}] x',
    '[{"lat": "1", "lon": "1"}]]',
    "[{'lat': '1', 'lon': '1'}]",
    '[{"lat": "1", "lon": "1"}',
    '[{"lat": 1, "lon": 2}], []',
    make_primary_response(1, 2, "ok"),
    make_primary_response('"1"', 2),
    make_primary_response(1, "null"),
    make_primary_response(1, 2) + "}",
    make_primary_response(1, 2)[:-1],
    f"[{make_primary_response(1, 2)}]",
]

FACILITY_HEADERS = [
    [
        "Reporting entity",
        "Facility name",
        "Type",
        "State",
        "Primary fuel",
        "Important notes",
        "Total emissions (t CO2-e)",
        "Electricity production (MWh)",
    ],
    [
        "Primary\nfuel",
        "STATE",
        "Facility  name",
        "Controlling corporation",
        "Scope 2 (t CO2-e)",
        "Total Scope 2 Emissions (t CO2-e)2",
        "Region",
        None,
        "State",
        "Total emissions (t CO2-e)",
    ],
    ["Facility name", "State", "Type"],
]
STATION_HEADER = [
    "Accreditation code",
    "Power station name",
    "State",
    "Postcode",
    "Installed capacity",
    "Fuel Source (s)",
    "Accreditation start date",
    "Suspension status",
    "Baseline (MWh)",
    "Comment",
]


def write_edge_case_tables(base_dir: str, output_dir: Path, seed: int = 7) -> None:
    """Copy the input tables from ``base_dir`` to ``output_dir``, adding edge-case rows."""
    rows_by_table = _generate_edge_case_rows(random.Random(seed))
    for name in SCHEMAS:
        base = pq.read_table(f"{base_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows_by_table.get(name, []), base.schema)
        if name == "geocode_cache":
            override_keys = set(edge_cases["query_text"].to_pylist())
            base = base.filter(
                [text not in override_keys for text in base["query_text"].to_pylist()]
            )
        pq.write_table(
            pa.concat_tables([edge_cases, base]), output_dir / f"{name}.parquet"
        )


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    """Assign sparse, increasing IDs to the rows."""
    return [
        {id_column: FIRST_ID + 9973 * index, **row} for index, row in enumerate(rows)
    ]


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    updates = _assign_ids(
        "update_id",
        [
            {
                "changed_at": utc_datetime(2026, rng.randint(1, 9)),
                "withdrawn": rng.random() < 0.25,
            }
            | _random_station(rng)
            for _ in range(70)
        ],
    )
    addresses = _random_addresses(rng)
    responses = _assign_ids(
        "response_id", [_random_response(rng, addresses) for _ in range(500)]
    )
    cached_points = [(None, None), (None, 150.0), (-30.0, None), *POINTS]
    return {
        "facility_reports": _assign_ids(
            "report_id", [_random_facility(rng) for _ in range(900)]
        ),
        "station_register": _assign_ids(
            "register_id",
            [{"source_file": "odd.csv", **_random_station(rng)} for _ in range(220)],
        ),
        "station_updates": updates + updates[::5],
        "state_measures": [
            {"measure_row_id": -index, **_random_measure(rng)} for index in range(1, 60)
        ],
        "geocode_responses": responses + responses[::7],
        "geocode_cache": [
            {
                "query_text": address,
                "provider": "primary",
                "cached_at": utc_datetime(2025),
                **dict(zip(("latitude", "longitude"), rng.choice(cached_points))),
            }
            for address in rng.sample(addresses, 60)
        ],
        "source_files": _assign_ids("file_id", _random_files(rng)),
        "match_reviews": _assign_ids(
            "review_id", [_random_review(rng) for _ in range(2500)]
        ),
    }


def _random_facility(rng: random.Random) -> dict:
    return {
        "source_file": rng.choice(["odd/a.csv", "odd/b.csv", ""]),
        "reporting_year_start": rng.choice(
            [2013, 2014, 2015, 2017, 2020, 2021, 2023, 2024]
        ),
        "landed_at": utc_datetime(rng.choice([2019, 2020, 2022, 2023, 2024])),
        "reporting_entity": rng.choice(COMPANIES),
        "facility_name": rng.choice(NAMES),
        "row_type": rng.choice([*"FFFFFFFFFFC", "f", " F", "FA", None]),
        "state": rng.choice(STATES),
        **{column: rng.choice(NUMBERS) for column in QUANTITY_COLUMNS},
        "grid_connected": rng.choice(["On", "Off", "", None]),
        "primary_fuel": rng.choice(FUELS),
        "important_notes": rng.choice(NOTES),
    }


def _random_station(rng: random.Random) -> dict:
    return {
        "accreditation_code": rng.choice(CODES),
        "power_station_name": rng.choice(NAMES),
        "state": rng.choice(STATES),
        "postcode": rng.choice(["0800", "", None]),
        "installed_capacity": rng.choice(NUMBERS),
        "fuel_source_s": rng.choice(FUELS),
        "accreditation_start_date": rng.choice(DATES),
        "suspension_status": rng.choice(SUSPENSION_STATUSES),
        "baseline_mwh": rng.choice(NUMBERS),
        "station_comment": rng.choice(NOTES),
    }


def _random_review(rng: random.Random) -> dict:
    return {
        "reviewed_at": utc_datetime(2026, rng.randint(1, 6)),
        "facility_name": rng.choice(NAMES),
        "facility_state": rng.choice(STATES),
        "accreditation_code": rng.choice([*CODES, "not in the register"]),
        "same_site": rng.choice([True, False, False, None]),
    }


def _random_measure(rng: random.Random) -> dict:
    return {
        "source_file": rng.choice(["odd.csv", ""]),
        "state": rng.choice(["NSW", "VIC", "nsw", "", "NAN"]),
        "measure_code": rng.choice(
            ["INCOME_4", "CABEE_5", "INCOME_4 ", "income_4", "Z", "", None]
        ),
        "parent_description": rng.choice(["Wages", "", None]),
        "description": rng.choice(["Earners", None]),
        **{f"y{year}": rng.choice(NUMBERS) for year in range(2013, 2026)},
    }


def _random_addresses(rng: random.Random) -> list[str]:
    places = sorted(
        {
            variant
            for name in NAMES
            if name is not None
            for variant in (name, name.lower())
        }
    )
    regions = [", New South Wales", ", Victoria", ", NAN", ", ", ""]
    addresses = [
        f"{place}{region}, Australia" for place in places for region in regions
    ]
    return rng.sample(addresses, len(addresses) * 3 // 4)


def _random_response(rng: random.Random, addresses: list[str]) -> dict:
    latitude, longitude = rng.choice(POINTS)
    provider, body = rng.choice(
        [
            ("primary", make_primary_response(latitude, longitude)),
            ("fallback", f' [{{"lat": "{latitude}", "lon": {longitude}}}, 5]\n'),
            ("other", make_primary_response(latitude, longitude)),
            ("primary", rng.choice(MALFORMED_BODIES)),
            ("fallback", rng.choice(MALFORMED_BODIES)),
        ]
    )
    return {
        "query_text": rng.choice([*addresses, None]),
        "provider": provider,
        "requested_at": utc_datetime(
            2026, 4, rng.choice([1, 9]), rng.choice([0, 23]), rng.choice([0, 59])
        ),
        "http_status": rng.choice([200, 200, 200, 200, 500, None]),
        "body": body,
    }


def _csv_bytes(rng: random.Random, rows: list[list]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode(
        rng.choice(["utf-8", "utf-8-sig", "cp1252"]), "replace"
    )


def _random_files(rng: random.Random) -> list[dict]:
    def random_cell(header: str | None) -> str | None:
        pools = {
            "name": NAMES,
            "state": STATES,
            "fuel": FUELS,
            "type": ["F", "F", "C", None],
            "entity": COMPANIES,
            "corporation": COMPANIES,
            "notes": NOTES,
        }
        words = (header or "").lower().split()
        return rng.choice(
            next((pools[word] for word in words if word in pools), NUMBERS)
        )

    files = []
    for header in FACILITY_HEADERS * 2:
        rows = [
            header,
            *[[random_cell(name) for name in header] for _ in range(25)],
            [],
            ["A footnote"],
        ]
        files.append(("facilities", "odd.csv", _csv_bytes(rng, rows)))
        files.append(
            (
                "facilities",
                "odd.XLSX",
                make_workbook(make_sheet_xml([["Title"], [], *rows])),
            )
        )
    station_rows = [
        STATION_HEADER,
        *[list(_random_station(rng).values()) for _ in range(80)],
    ]
    measure_header = ["Measure Code", "Parent Description", "Description"]
    measure_rows = [
        ["INCOME_4", "Wages", None, "0", "1,000", "-"],
        ["CABEE_5"],
        ["Z", "", "", "1"],
    ]
    files += [
        ("stations", "odd.csv", _csv_bytes(rng, station_rows)),
        ("stations", "odd.xlsx", make_workbook(make_sheet_xml(station_rows[:9]))),
        (
            "measures",
            "odd.csv",
            _csv_bytes(rng, [[*measure_header, "2021", "2015", "2021"], *measure_rows]),
        ),
        (
            "measures",
            "odd.csv",
            _csv_bytes(rng, [[*measure_header, "2013"], *measure_rows]),
        ),
        ("facilities", "odd.csv", b""),
        ("facilities", "odd.csv", b'Facility name,State\n"cut short'),
        ("facilities", "odd.csv", b"N/A,,\n\n"),
        ("facilities", "odd.xlsx", b"<html>Not found</html>"),
        ("notes", "odd.txt", b",\nfirst\nsecond"),
    ]
    return [
        {
            "portal_id": 99,
            "dataset": dataset,
            "file_name": name,
            "file_bytes": content,
            "reporting_year_start": rng.choice([2014, 2020, 2020, 2023]),
            "state": "VIC",
            "landed_at": utc_datetime(2026, rng.randint(1, 6)),
        }
        for dataset, name, content in files
    ]
