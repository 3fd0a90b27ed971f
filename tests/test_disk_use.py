"""Tests that jobs minimize shuffles and storage for wide rows."""

import re

from gridledger.operators import matching
from gridledger.plans.ledger import Ledger
from tests import builders
from tests.support import assert_same_table
from tests.test_plans import get_executed_plan


def test_links_and_coordinates_are_attached_in_one_shuffle_join(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ledger = Ledger(spark, data_dir)
    assert (
        len(re.findall(r"SortMergeJoin .*_salt#", get_executed_plan(ledger.geocoded)))
        == 1
    )
    two_join_result = ledger.with_coordinates(ledger.consolidated)
    assert_same_table(ledger.geocoded.toArrow(), two_join_result.toArrow())


def test_linking_shuffles_station_index_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = matching.station_index(builders.stations(spark, {}))
    plan = get_executed_plan(
        matching.link_facilities(builders.facilities(spark, {}), index)
    )
    # Expect two shuffles on match_key: one for the station index and one for the facility names.
    assert len(re.findall(r"Exchange hashpartitioning.*match_key", plan)) == 2


def test_database_tables_use_zstd_compression(spark, workspace):
    stored = workspace.geocoded.replace("numbers", spark.range(10))
    assert {path.split(".")[-2] for path in stored.inputFiles()} == {"zstd"}
