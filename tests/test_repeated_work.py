"""Tests that jobs avoid redundant parsing, sorting and shuffling."""

import re
from unittest.mock import Mock

from pyspark.sql import functions as F

from gridledger.operators import gazetteer, geocoding, indicators, views
from gridledger.plans import outputs
from gridledger.plans.full_run import RunInputs
from gridledger.plans.refresh import publish_edition
from gridledger.sources.csv_records import parse_csv_records
from gridledger.sources.delivery import Delivery
from gridledger.sources.tables import default_state_codes
from gridledger.storage.csv_export import CsvExport
from tests.builders import utc_datetime, facilities, make_df, raw
from tests.support import collect_sorted_rows
from tests.test_plans import get_executed_plan

# The source file and geocoder response are synthetic test data.
FILE = {
    "file_bytes": b"Reporting entity,Facility name,State,Primary fuel\nA,Dam,SA,Hydro"
}
RESPONSE = {"provider": "fallback", "body": '[{"lat": "-34", "lon": "138"}]'}


def test_publish_edition_writes_all_exports_without_reading_them(
    spark, workspace, monkeypatch
):
    response = {**RESPONSE, "query_text": "Dam, South Australia, Australia"}
    geocode_inputs = raw(spark, "geocode_cache"), raw(
        spark, "geocode_responses", response
    )
    inputs = RunInputs(
        raw(spark, "source_files", FILE), *geocode_inputs, default_state_codes(spark)
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            CsvExport, "read", Mock(side_effect=AssertionError("an export was parsed"))
        )
        edition = publish_edition(workspace, inputs)

    geocoded = edition.export(outputs.GEOCODED_EXPORT).read()
    for df in (geocoded, edition.warehouse.read(views.FACILITY_EMISSIONS_MAP)):
        assert collect_sorted_rows(df, "facility_name", "latitude") == [("Dam", -34.0)]
    for output in outputs.INTEGRATION_OUTPUTS.values():
        exported = edition.export(output.export).read()
        assert exported.collect() == edition.integrated.read(output.table).collect()


def test_responses_for_cached_addresses_are_not_parsed(spark, monkeypatch):
    parse_spy = Mock(wraps=gazetteer.parse_responses)
    monkeypatch.setattr(gazetteer, "parse_responses", parse_spy)
    cache = raw(
        spark, "geocode_cache", {"query_text": "old", "cached_at": utc_datetime(2025)}
    )
    responses = raw(
        spark,
        "geocode_responses",
        *[{**RESPONSE, "query_text": q} for q in ("old", "new")]
    )
    assert collect_sorted_rows(
        gazetteer.build_new_cache_entries(cache, responses), "query_text", "latitude"
    ) == [("new", -34.0)]
    assert collect_sorted_rows(parse_spy.call_args.args[0], "query_text") == [("new",)]


def test_retry_queue_ranks_only_facilities_with_failed_addresses(spark, monkeypatch):
    pending_spy = Mock(wraps=geocoding.pending_queries)
    monkeypatch.setattr(geocoding, "pending_queries", pending_spy)
    facilities_df = facilities(
        spark, {"facility_name": "Dam"}, {"facility_name": "Mill"}
    )
    queries = geocoding.address_queries(facilities_df, default_state_codes(spark))
    failed_queries = make_df(spark, "query_text string", [("dam, Australia",)])
    retries = geocoding.build_retry_queue(
        queries, raw(spark, "geocode_cache"), failed_queries
    )
    assert collect_sorted_rows(retries, "query_text", "facility_count") == [
        ("dam, Australia", 1)
    ]
    assert collect_sorted_rows(pending_spy.call_args.args[0]) == collect_sorted_rows(
        queries.filter("facility_name = 'Dam'")
    )


def test_pivot_selects_first_value_in_file_order_without_sorting(spark):
    name = "total_businesses_count"
    rows = [(2**63 - 1, 1, 1.0), (2**63 - 2, 2**31 - 1, 2.0)]
    key_columns = {
        "state": F.lit("SA"),
        indicators.YEAR: F.lit(2020),
        "measure_name": F.lit(name),
    }
    measures = make_df(
        spark, "file_id bigint, row_no int, value double", rows
    ).withColumns(key_columns)
    pivoted = indicators.pivot_measures(measures)
    assert "SortAggregate" not in get_executed_plan(pivoted)
    assert collect_sorted_rows(pivoted, name) == [(2.0,)]


def test_dataset_filter_is_pushed_down_before_layout_join(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(
        Delivery.parse(raw(spark, "source_files", FILE)).station_lines()
    )
    (records_scan,) = re.findall("FileScan .*cells#.*", plan)
    assert "EqualTo(dataset,stations)" in records_scan


def test_quoted_and_unquoted_fields_are_parsed_consistently(spark):
    content = b'a,,b ,\n"a","","b ",\n"a""b","""","a"b",a"b"'
    records = parse_csv_records(
        raw(spark, "source_files", {"file_bytes": content})
    ).orderBy("row_no")
    assert [record.cells for record in records.collect()] == [
        ["a", "", "b ", ""],
        ["a", "", "b ", ""],
        ['a"b', '"', 'ab"', 'a"b"'],
    ]
