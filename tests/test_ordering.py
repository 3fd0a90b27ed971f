"""Tests for row numbering and running totals across many partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gridledger.primitives import ordering
from gridledger.primitives.ordering import (
    number_by_position,
    number_rows,
    add_running_totals,
)
from tests.builders import make_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_rows_are_numbered_by_code_point_with_nulls_last(spark, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    texts = [
        *map(str, range(300)),
        "",
        "Z",
        "a",
        "é",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
    ]
    df = make_df(
        spark, "text string", [(text,) for text in [None, *texts]]
    ).repartition(5)
    assert collect_sorted_rows(number_rows(df, ["text"], "id", first=11)) == list(
        enumerate([*sorted(texts), None], start=11)
    )


def test_number_by_position_handles_gaps_and_negative_values(spark):
    rng = random.Random(1)
    positions = {
        *range(65_500, 65_600),
        *(rng.randint(-(2**62), 2**62) for _ in range(200)),
        -1,
        0,
    }
    keys = [(rng.choice([1, 1, 1, 2]), position) for position in positions]
    df = make_df(spark, "year int, position bigint", keys).repartition(5)
    assert collect_sorted_rows(number_by_position(df, ["year", "position"], "id")) == [
        (number, *key) for number, key in enumerate(sorted(keys), start=1)
    ]


def test_running_totals_reset_per_group_across_partitions(spark):
    group_sizes = {"hot": 400, "lone": 1, "small": 30}
    rows = [
        (group, step) for group, size in group_sizes.items() for step in range(size)
    ]
    totals = add_running_totals(
        make_df(spark, "group string, step int", rows),
        ["group"],
        ["step"],
        {"sum": F.col("step")},
    )
    assert collect_sorted_rows(totals) == [
        (group, step, total)
        for group, size in group_sizes.items()
        for step, total in enumerate(accumulate(range(size)))
    ]


def test_numbering_handles_empty_input(spark):
    empty_df = make_df(spark, "position bigint", [])
    assert number_rows(empty_df, ["position"], "id").collect() == []
    assert number_by_position(empty_df, ["position"], "id").collect() == []


def test_number_by_position_does_not_shuffle_large_input(spark):
    df = spark.range(300_000, numPartitions=5).selectExpr(
        "id % 2 AS year",
        "3 * id - 9000 AS position",
        "id % 2 * 150000 + id DIV 2 + 1 AS expected",
        "spark_partition_id() AS task",
    )
    numbered = number_by_position(df, ["year", "position"], "id")
    unshuffled = numbered.withColumn("last_task", F.spark_partition_id()).filter(
        "task = last_task"
    )
    assert unshuffled.filter("id = expected").count() == 300_000


@pytest.mark.parametrize("extra", [[], [7, 7, 2048], [2**63 - 1, -(2**63)]])
def test_bitmap_numbering_matches_sort_for_gaps_duplicates_and_extremes(
    spark, monkeypatch, extra
):
    monkeypatch.setattr(ordering, "_MIN_ROWS_FOR_BITMAPS", 0)
    positions = random.Random(3).sample(range(-3000, 5000), 6000) + extra
    numbered = number_by_position(
        make_df(spark, "place bigint", zip(positions)), ["place"], "id"
    )
    assert collect_sorted_rows(numbered) == list(enumerate(sorted(positions), start=1))
