"""Example-based tests for the column functions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridledger.functions import addresses, dates, fuels, geometry, names, numbers, text
from gridledger.periods import YearRange, period_label
from tests.builders import make_df


def assert_column_function(
    spark, function, examples: dict, input_type: str = "string"
) -> None:
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in examples])
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == examples
    )


def test_name_keys(spark):
    assert_column_function(
        spark,
        lambda _: F.array(*names.name_keys("value")),
        {
            "Mt. Alder Wind-Farm": [
                "mount alder wind farm",
                "mount alder wind farm",
                "mount alder",
            ],
            "Mt.Alder": ["mountalder"] * 3,
            "B&Q Pty Ltd - Solar - NSW": [
                "b and q pty ltd solar nsw",
                "b and q",
                "b and q",
            ],
            "Depot - Windsor Road": ["depot windsor road", "depot", "depot"],
            "Depot - Gas\nWorks": ["depot gas works"] * 3,
            "SA Mill Co-generation": [
                "sa mill co generation",
                "mill generation",
                "mill generation",
            ],
            "Wagga Wagga Solar Farm": [*["wagga wagga solar farm"] * 2, "wagga wagga"],
            "Alder_Pty": ["alder pty", "alder pty", "alder"],
            "Émt Café": ["mt caf"] * 3,
            "Solar Farm": ["solar farm", "solar farm", ""],
            "???": ["", "", ""],
            None: [None] * 3,
        },
    )


def test_parse_quantity(spark):
    invalid = [
        "",
        "-",
        "5%",
        "1d",
        "(120)",
        "1 250",
        "0x1p3",
        "inf",
        "nan",
        "1e999",
        "e5",
        None,
    ]
    assert_column_function(
        spark,
        numbers.parse_quantity,
        {
            "1,234.5": 1234.5,
            " -7\t": -7.0,
            "5.": 5.0,
            "+.5": 0.5,
            "2E+3": 2000.0,
            **dict.fromkeys(invalid),
        },
    )


def test_parse_day_first_date(spark):
    april_third = dict.fromkeys(
        ["3/04/2015", "03-4-2015", " 2015-04-03\xa0"], date(2015, 4, 3)
    )
    invalid = [
        "31/02/2015",
        "12/25/2018",
        "3/4/15",
        "3/4-2015",
        "2015-4-3",
        "2015",
        "1/1/0000",
        None,
    ]
    assert_column_function(
        spark, dates.parse_day_first_date, april_third | dict.fromkeys(invalid)
    )


def test_fuel_family_returns_first_family_with_matching_keyword(spark):
    assert_column_function(
        spark,
        fuels.fuel_family,
        {
            "Waste Coal Mine Gas": "bioenergy",
            "Coal Seam Gas": "gas",
            "Wind, Solar": "solar",
            "HYDROGEN": "hydro",
            "Biodiesel": "liquid_fuel",
            "Wood": "other",
            " NaN ": "unknown",
            "\t": "unknown",
            None: "unknown",
        },
    )


def test_state_codes_and_headers_are_normalized(spark):
    assert_column_function(
        spark,
        text.state_code,
        {" nsw\xa0": "NSW", " ": "", "n.s.w.": "N.S.W.", None: "NAN"},
    )
    assert_column_function(
        spark,
        text.header_key,
        {
            "Fuel Source (s)": "fuel_source_s",
            " Scope 1\n(t CO2-e)": "scope_1_t_co2_e",
            "%": "",
        },
    )


def test_addresses_are_ranked_by_specificity_and_deduplicated(spark):
    assert_column_function(
        spark,
        lambda name: addresses.build_ranked_addresses(name, F.lit("Victoria")),
        {
            "Alder LFG Plant": [
                "Alder LFG Plant, Victoria, Australia",
                "alder, Victoria, Australia",
                "alder, Australia",
            ],
            "alder": ["alder, Victoria, Australia", "alder, Australia"],
            "Power Station": ["Power Station, Victoria, Australia"],
            None: [],
        },
    )
    assert_column_function(
        spark, addresses.place_name, {"Plantation Road": "ation road"}
    )


def test_period_label_handles_century_boundary(spark):
    assert_column_function(
        spark, period_label, {1999: "1999-00", 2008: "2008-09"}, "int"
    )


def test_year_range_requires_at_least_one_period():
    assert list(YearRange(2020, 2022).end_years) == [2021, 2022]
    with pytest.raises(ValueError, match="must be after"):
        YearRange(2020, 2020)


@pytest.mark.parametrize(
    ("points", "degrees"),
    [
        ((-33.9, 151.2, -33.9, 151.2), 0),
        ((0, 179.5, 0, -179.5), 1),
        ((12, 30, -12, -150), 180),
    ],
)
def test_great_circle_distances(spark, points, degrees):
    distance = (
        spark.range(1).select(geometry.great_circle_km(*map(F.lit, points))).first()[0]
    )
    assert distance == pytest.approx(math.radians(degrees) * 6371, rel=1e-7, abs=0)
