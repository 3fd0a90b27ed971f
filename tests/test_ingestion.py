"""Tests for header detection, validation and ingestion of raw files."""

from collections import Counter, defaultdict

import pytest

from gridledger.columns import EMISSIONS
from gridledger.periods import YearRange
from gridledger.plans import integration
from gridledger.plans.reports import DataCheckError
from gridledger.queries import files as queries
from gridledger.queries.streams import stream_file_ingest
from gridledger.sources.datasets import FACILITIES, MEASURES
from gridledger.sources.delivery import Delivery
from gridledger.sources.landing import read_landing_folder
from gridledger.sources.layouts import summarize_schema_drift
from tests.builders import raw, make_sheet_xml, make_workbook
from tests.plain_files import read_reference_files
from tests.support import assert_same_rows, expected_rows, collect_sorted_rows

HEADER = "Reporting entity,Facility name,State,Primary fuel"


def test_headers_match_reference(spark, data_dir):
    expected = [
        (file.row["file_id"], col_no, file.header_row, *header)
        for file in read_reference_files(data_dir)
        for col_no, header in file.headers.items()
    ]
    assert collect_sorted_rows(queries.file_headers(spark, data_dir)) == sorted(
        expected
    )


def test_validation_results_match_reference(spark, data_dir):
    expected = [
        (file.row["file_id"], file.row["dataset"], file.row["file_name"], *file.verdict)
        for file in read_reference_files(data_dir)
    ]
    assert len({status for _, _, _, status, _, _ in expected}) == 5
    assert collect_sorted_rows(queries.file_validation(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.ingest_facility_files, "clean_facilities"),
        (queries.ingest_station_files, "clean_stations"),
        (queries.ingest_measure_files, "clean_measures"),
    ],
)
def test_file_ingestion_matches_equivalent_table_load(
    spark, data_dir, file_lines, query, statement
):
    expected = expected_rows(file_lines.data_dir, statement)
    expected = expected.select(
        [name for name in expected.column_names if name != "row_type"]
    )
    assert_same_rows(
        query(spark, data_dir).drop("row_type").collect(),
        [
            (*file_lines.origins[row_id], *values)
            for row_id, *values in zip(*expected.to_pydict().values())
        ],
    )


def test_streaming_ingestion_matches_batch(spark, data_dir, file_lines):
    emissions = defaultdict(list)
    for row in expected_rows(file_lines.data_dir, "clean_facilities").to_pylist():
        emissions[file_lines.origins[row["report_id"]][0]].append(row[EMISSIONS] or 0.0)
    expected = [
        (
            file_id,
            file.verdict[0],
            len(emissions[file_id]),
            sum(emissions[file_id], 0.0),
        )
        for file in read_reference_files(data_dir)
        for file_id in [file.row["file_id"]]
        if file.row["dataset"] == FACILITIES
        and file.row["reporting_year_start"] in range(2014, 2024)
    ]
    assert_same_rows(stream_file_ingest(spark, data_dir).collect(), expected)


def test_file_without_type_column_keeps_all_non_empty_rows(spark):
    files = raw(
        spark,
        "source_files",
        {"file_bytes": f"{HEADER}\nAlder,Mill\n,,,\nA footnote".encode()},
        {
            "file_bytes": f"{HEADER},Type\nBirch,Dam,,,F\nBirch,Total,,,C\nA footnote".encode()
        },
    )
    facilities_df = Delivery.parse(files).facility_lines()
    assert collect_sorted_rows(
        facilities_df, "file_id", "row_no", "reporting_entity", "row_type"
    ) == [
        (1, 2, "Alder", None),
        (1, 4, "A footnote", None),
        (2, 2, "Birch", "F"),
    ]


def test_header_detection_scans_only_first_ten_rows(spark):
    def make_file_with_titles(title_row_count: int) -> dict:
        rows = [*[["Title"]] * title_row_count, HEADER.split(","), ["Alder", "Mill"]]
        return {
            "file_name": "book.xlsx",
            "file_bytes": make_workbook(make_sheet_xml(rows)),
        }

    results = Delivery.parse(
        raw(spark, "source_files", make_file_with_titles(9), make_file_with_titles(10))
    ).verdicts()
    assert collect_sorted_rows(results, "file_id", "status", "data_rows") == [
        (1, "ok", 1),
        (2, "missing_columns", None),
    ]


def test_ingest_keeps_unknown_and_duplicate_columns_and_quarantines_invalid_files(
    spark, workspace
):
    files = raw(
        spark,
        "source_files",
        {
            "file_bytes": f"{HEADER},Region,State,\nAlder,Mill,NSW,Gas,North,VIC,stray".encode()
        },
        {"file_bytes": b"Facility name,State\nMill,NSW"},
    )
    integration.ingest(workspace, files, FACILITIES)
    (row,) = workspace.integrated.read("nger_facilities").collect()
    assert row["state"] == "NSW"
    assert row["other_cells"] == {"region": "North", "state#6": "VIC", "#7": "stray"}
    quarantined = workspace.table(integration.QUARANTINE_TABLE).read()
    assert collect_sorted_rows(quarantined, "file_id", "missing_columns") == [
        (2, "primary_fuel,reporting_entity")
    ]


def test_schema_drift_reports_aliases_and_unmapped_renames(spark):
    renamed = (
        HEADER.replace("Reporting entity", "Controlling corporation") + ",Type,Network"
    )
    contents = [
        HEADER.encode(),
        b"",
        HEADER.upper().encode(),
        renamed.encode() + b"\n\x96",
    ]
    delivery = Delivery.parse(
        raw(spark, "source_files", *[{"file_bytes": c} for c in contents])
    )
    baseline, drifted = (
        summarize_schema_drift(delivery.files).orderBy("first_file_id").collect()
    )
    assert (
        baseline["file_format"],
        baseline["file_count"],
        baseline["unknown_columns"],
    ) == ("utf-8", 2, "")
    assert (drifted["file_format"], drifted["unknown_columns"]) == ("cp1252", "network")
    assert drifted["aliases_used"] == "controlling_corporation"
    assert "grid" in drifted["absent_columns"].split(",")


def test_schema_drift_counts_all_files_with_headers(spark, data_dir):
    expected = Counter(
        ",".join(header for _, (_, header, _) in sorted(file.headers.items()))
        for file in read_reference_files(data_dir)
        if file.headers
    )
    file_counts = (
        queries.file_layout_drift(spark, data_dir).groupBy("headers").sum("file_count")
    )
    assert dict(file_counts.collect()) == expected


def test_ingest_raises_when_no_facility_file_is_usable(spark, workspace):
    too_old = {
        "reporting_year_start": 2001,
        "file_bytes": f"{HEADER}\na,b,c,d".encode(),
    }
    files = raw(spark, "source_files", too_old, {"file_bytes": b""})
    with pytest.raises(
        DataCheckError, match="no usable facility file for 2014 to 2024"
    ):
        integration.ingest(workspace, files, FACILITIES)
    assert collect_sorted_rows(
        workspace.table(integration.QUARANTINE_TABLE).read(), "status"
    ) == [("empty",)]


def test_ingest_loads_only_measure_columns_in_year_range(spark, workspace):
    content = (
        b"Measure code,Parent description,Description,2000,2001,2002\nCABEE_5,a,b,1,2,3"
    )
    files = raw(
        spark,
        "source_files",
        {"dataset": MEASURES, "state": "SA", "file_bytes": content},
    )
    loaded = integration.ingest(
        workspace, files, MEASURES, years=YearRange(2000, 2005)
    )[MEASURES]
    assert collect_sorted_rows(loaded, "state", "abs_reference_year", "value") == [
        ("SA", 2001, 2.0),
        ("SA", 2002, 3.0),
    ]


def test_read_landing_folder_derives_metadata_from_file_names(spark, tmp_path):
    for name in (
        "a/abs_ste_4_sa.csv",
        "b/cer_historical_accredited_power_stations.csv",
        "c/d/nger_electricity_2016-17.xlsx",
        "c/readme.txt",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(name[0].encode())
    files = read_landing_folder(spark, str(tmp_path))
    assert collect_sorted_rows(
        files, "file_id", "dataset", "reporting_year_start", "state", "file_bytes"
    ) == [
        (1, "measures", None, "SA", b"a"),
        (2, "stations", None, None, b"b"),
        (3, "facilities", 2016, None, b"c"),
        (4, None, None, None, b""),
    ]


def test_empty_and_misnamed_files_are_listed_in_quarantine(spark, workspace, tmp_path):
    folder = tmp_path / "new files"
    content = f"{HEADER}\nA,Dam,SA,Hydro"
    folder.mkdir()
    (folder / "nger_electricity_2020-21.csv").write_text(content)
    (folder / "nger_electricity_2021-22.csv").touch()
    (folder / "NGER electricity+2022-23.csv").write_text(content)
    loaded = integration.ingest(
        workspace, read_landing_folder(spark, str(folder)), FACILITIES
    )
    assert collect_sorted_rows(loaded[FACILITIES], "reporting_period") == [("2020-21",)]
    assert collect_sorted_rows(
        workspace.table(integration.QUARANTINE_TABLE).read(), "file_name", "status"
    ) == [
        ("NGER electricity+2022-23.csv", "unknown_name"),
        ("nger_electricity_2021-22.csv", "empty"),
    ]
