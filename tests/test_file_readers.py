"""Tests for parsing CSV files and workbooks into cells."""

import itertools

import pytest
from pyspark.sql import functions as F

from gridledger.queries import files as queries
from gridledger.sources import csv_records
from gridledger.sources.records import explode_cells, scan_csv_files, scan_workbooks
from tests.builders import raw, make_sheet_xml, make_workbook
from tests.plain_files import read_reference_files, read_csv
from tests.support import collect_sorted_rows


def csv_cells(spark, *contents):
    files = raw(
        spark, "source_files", *[{"file_bytes": content} for content in contents]
    )
    return explode_cells(scan_csv_files(files), "encoding")


def workbook_cells(spark, *contents):
    rows = [{"file_name": "book.XlsX", "file_bytes": content} for content in contents]
    return collect_sorted_rows(
        explode_cells(scan_workbooks(raw(spark, "source_files", *rows)))
    )


@pytest.mark.parametrize("in_pieces", [False, True])
def test_csv_parsing_matches_stdlib_for_all_short_inputs(spark, monkeypatch, in_pieces):
    if in_pieces:
        monkeypatch.setattr(csv_records, "RECORDS_PER_PIECE", 2)
    contents = [
        bytes(characters)
        for length in range(7)
        for characters in itertools.product(b'a",\n\r', repeat=length)
    ]
    expected = [
        (file_id, *position, cell)
        for file_id, content in enumerate(contents, start=1)
        for position, cell in read_csv(content)[1].items()
    ]
    assert collect_sorted_rows(csv_cells(spark, *contents).drop("encoding")) == expected


def test_each_file_is_decoded_with_first_valid_encoding(spark):
    cells = csv_cells(
        spark,
        "Café".encode(),
        "Café".encode("utf-8-sig"),
        "Café – €5".encode("cp1252"),
        b"Caf\xe9 \x81\x96",
    )
    assert collect_sorted_rows(cells, "file_id", "encoding", "cell") == [
        (1, "utf-8", "Café"),
        (2, "utf-8", "Café"),
        (3, "cp1252", "Café – €5"),
        (4, "latin-1", "Café \x81\x96"),
    ]


def test_null_markers_match_exactly_and_backslashes_are_literal(spark):
    cells = csv_cells(spark, b'N/A,"NULL", N/A,none,"D:\\",-')
    assert collect_sorted_rows(cells, "col_no", "cell") == [
        (3, " N/A"),
        (4, "none"),
        (5, "D:\\"),
        (6, "-"),
    ]


def test_large_cells_and_long_files_are_not_truncated(spark):
    large_cell = 'a "quoted" line\n' * 100_000
    content = '"' + large_cell.replace('"', '""') + '"\n' + "x,y\n" * 50_000
    cells = csv_cells(spark, content.encode())
    assert cells.count() == 100_001
    assert cells.filter("row_no = 1").first()["cell"] == large_cell


def test_large_file_records_are_distributed_across_partitions(spark, many_partitions):
    content = "".join(f"{number:030}\n" for number in range(1, 60_001)).encode()
    cells = csv_cells(spark, content, content + b'"cut short')
    partition_counts = cells.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.count_if(F.expr("int(cell) = row_no")).alias("in_place"),
    )
    max_rows, total_rows, matching_rows = partition_counts.agg(
        F.max("rows"), F.sum("rows"), F.sum("in_place")
    ).first()
    assert total_rows == matching_rows == 60_000
    assert max_rows < total_rows / 3


def test_workbook_cells_preserve_position_and_stored_text(spark):
    shared_strings = (
        "<si><t> padded </t></si>"
        "<si><r><t>CO</t></r><r><t>2</t></r><rPh><t>hint</t></rPh></si>"
    )
    sheet = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AB2" t="s"><v>1</v></c></row>'
        '<row><c><f>1+1</f><v>2.50</v></c><c t="e"><v>#N/A</v></c><c t="b"><v>1</v></c><c/></row>'
    )
    assert workbook_cells(spark, make_workbook(sheet, shared_strings)) == [
        (1, 2, 2, " padded "),
        (1, 2, 28, "CO2"),
        (1, 3, 1, "2.50"),
        (1, 3, 3, "1"),
    ]


def test_corrupt_workbooks_are_skipped_without_failing_the_scan(spark):
    valid_workbook = make_workbook(make_sheet_xml([["fine"]]))
    # Each of these is corrupted on purpose for the test.
    corrupt_workbooks = [
        b"",
        b"<html>",
        valid_workbook[: len(valid_workbook) // 2],
        make_workbook(make_sheet_xml([["lost"]]) + "<row>"),
        make_workbook('<row><c t="s"><v>7</v></c></row>'),
        make_workbook('<row><c r="ZZZZZZZZ1"><v>7</v></c></row>'),
        make_workbook('<row r="99999999999"><c><v>7</v></c></row>'),
    ]
    assert workbook_cells(spark, valid_workbook, *corrupt_workbooks) == [
        (1, 1, 1, "fine")
    ]


def test_multi_batch_sheet_is_read_atomically(spark):
    numbers = range(1, 25_001)
    sheet = make_sheet_xml([[str(number)] for number in numbers])
    # The second workbook is corrupted on purpose, after its last row.
    cells = workbook_cells(spark, make_workbook(sheet), make_workbook(sheet + "<row>"))
    assert cells == [(1, number, 1, str(number)) for number in numbers]


def test_scans_match_reference_for_all_files(spark, data_dir):
    expected_csv, expected_workbook = [], []
    for file in read_reference_files(data_dir):
        file_id = file.row["file_id"]
        if file.is_workbook:
            expected_workbook += [
                (file_id, *position, cell) for position, cell in file.grid.items()
            ]
        else:
            encoding, grid = read_csv(file.row["file_bytes"])
            expected_csv += [
                (file_id, *position, encoding, cell) for position, cell in grid.items()
            ]
    assert collect_sorted_rows(queries.csv_scan(spark, data_dir)) == sorted(
        expected_csv
    )
    assert collect_sorted_rows(queries.workbook_scan(spark, data_dir)) == sorted(
        expected_workbook
    )
