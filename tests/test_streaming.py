"""Tests for streaming jobs under restarts, crashes, duplicates and late-arriving data."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridledger.columns import MWH
from gridledger.session import for_streaming
from gridledger.streaming import (
    arrivals,
    facility_files,
    facility_links,
    provider_health,
    state_totals,
)
from gridledger.streaming.arrivals import (
    run_available_now,
    read_appended,
    read_landing_stream,
)
from tests.builders import utc_datetime, make_primary_response, raw, stations
from tests.support import collect_sorted_rows


@pytest.fixture
def deliver_twice(spark, workspace, tmp_path, monkeypatch):
    """Run a job on two batches, replaying the second after a crash between write and commit."""

    @contextmanager
    def crash_before_commit(_):
        yield
        raise OSError("the job died")

    def run_with_replay(job, table, first_batch, second_batch):
        def run_stream():
            run_available_now(
                job(workspace, read_landing_stream(spark, str(tmp_path), table))
            )

        first_batch.write.mode("append").parquet(str(tmp_path))
        run_stream()
        second_batch.write.mode("append").parquet(str(tmp_path))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died"
        ):
            patch.setattr(arrivals, "scratch_scope", crash_before_commit)
            run_stream()
        run_stream()

    return run_with_replay


def test_totals_count_distinct_names_and_sum_each_row_exactly_once(
    spark, workspace, deliver_twice
):
    reports_df = raw(
        spark,
        "facility_reports",
        {MWH: "1"},
        {MWH: "10"},
        {MWH: "100", "facility_name": "Birch Dam", "reporting_entity": None},
        {"reporting_year_start": 2014, "facility_name": None},
    )
    first_batch = reports_df.filter("report_id = 1")
    second_batch = reports_df.filter("report_id > 1")
    deliver_twice(
        state_totals.maintain_totals, "facility_reports", first_batch, second_batch
    )
    totals_df = workspace.versioned_table(state_totals.TOTALS_TABLE).read()
    assert collect_sorted_rows(
        totals_df, "reporting_period", "facility_count", "reporting_entity_count", MWH
    ) == [
        ("2014-15", 0, 1, 0.0),
        ("2020-21", 2, 1, 111.0),
    ]


def test_local_streaming_session_has_its_own_shuffle_partition_count(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "5000",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    streaming_conf = for_streaming(spark).conf
    num_cores = spark.sparkContext.defaultParallelism
    assert streaming_conf.get("spark.sql.shuffle.partitions") == str(num_cores)
    assert streaming_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_links_and_review_queue_rows_are_written_exactly_once(
    spark, workspace, deliver_twice
):
    index = facility_links.store_index(workspace, stations(spark, {}))
    reports_df = raw(
        spark, "facility_reports", {}, {"primary_fuel": "Wind"}, {"row_type": "C"}
    )
    deliver_twice(
        lambda _, stream: facility_links.link_arrivals(workspace, stream, index),
        "facility_reports",
        reports_df.filter("report_id = 1"),
        reports_df.filter("report_id > 1"),
    )
    links_df = read_appended(workspace, facility_links.LINKS_TABLE)
    assert collect_sorted_rows(links_df, "report_id", "facility_match_found") == [
        (1, True),
        (2, False),
    ]
    assert collect_sorted_rows(
        read_appended(workspace, facility_links.REVIEW_QUEUE_TABLE), "report_id"
    ) == [(2,)]


def test_each_file_is_loaded_or_quarantined_once(spark, workspace, deliver_twice):
    valid_file = {
        "file_bytes": b"Reporting entity,Facility name,State,Primary fuel\na,b,c,d\na,b,c,d"
    }
    files_df = raw(spark, "source_files", valid_file, valid_file, {"file_bytes": b""})
    first_batch = files_df.filter("file_id = 1")
    second_batch = files_df.filter("file_id > 1")
    deliver_twice(
        facility_files.load_facility_files, "source_files", first_batch, second_batch
    )
    assert collect_sorted_rows(facility_files.load_summary(workspace)) == [
        (1, "ok", 2, 0.0),
        (2, "ok", 2, 0.0),
        (3, "empty", 0, 0.0),
    ]


def test_provider_health_deduplicates_and_includes_late_responses(
    spark, workspace, deliver_twice, configure
):
    configure({"spark.sql.session.timeZone": "Australia/Darwin"})
    responses_df = raw(
        spark,
        "geocode_responses",
        {
            "requested_at": utc_datetime(2026, 6, 1, 10, 0),
            "body": make_primary_response(1, 2),
        },
        {"requested_at": utc_datetime(2026, 6, 1, 10, 59), "http_status": None},
        {"requested_at": utc_datetime(2020, 1, 1, 3, 30), "body": "[]"},
    )
    first_batch = responses_df.filter("response_id = 1")
    deliver_twice(
        provider_health.monitor_providers,
        "geocode_responses",
        first_batch,
        responses_df,
    )
    health_df = workspace.versioned_table(provider_health.HOURLY_HEALTH_TABLE).read()
    assert collect_sorted_rows(
        health_df.withColumn("hour_start", F.unix_seconds("hour_start"))
    ) == [
        ("primary", utc_datetime(2020, 1, 1, 3).timestamp(), 1, 0, 0, 0.0),
        ("primary", utc_datetime(2026, 6, 1, 10).timestamp(), 2, 1, 1, 0.5),
    ]
