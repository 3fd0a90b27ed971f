"""Tests for reading CSV files written by external tools."""

import csv
import gzip

import pytest
from pyspark.sql.types import StructType

from gridledger.sources.plain_csv import MissingColumnsError, read_plain_csv
from tests.support import collect_sorted_rows

SCHEMA = "postcode string, station_comment string, year int, found boolean"


def write(path, rows, encoding="utf-8", **dialect):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(rows)


def test_header_and_line_endings_are_detected_per_file(spark, tmp_path):
    comment = ' a "b", c\\\r\nd\ne\rf '
    write(
        tmp_path / "part a.csv",
        [
            ["Comment", "extra", "found", "postcode", "year"],
            [comment, "x", "True", "0800", "2015.0"],
            ["N/A", "x", "False", "", ""],
        ],
        encoding="utf-8-sig",
    )
    write(
        tmp_path / "part b.csv",
        [
            ["year", "postcode", "found", "station_comment"],
            ["2016", "2000", "", comment],
        ],
        lineterminator="\n",
        quoting=csv.QUOTE_ALL,
    )
    (tmp_path / "part c.csv").touch()
    assert collect_sorted_rows(
        read_plain_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "place")
    ) == [
        (1, "0800", comment, 2015, True),
        (2, None, "N/A", None, False),
        (3, "2000", comment, 2016, None),
    ]


def test_error_lists_missing_columns(spark, tmp_path):
    write(tmp_path / "short.csv", [["postcode", "comment"]])
    with pytest.raises(MissingColumnsError, match="short.csv lacks year, found"):
        read_plain_csv(spark, str(tmp_path / "short.csv"), StructType.fromDDL(SCHEMA))


def test_gzipped_csv_headers_are_read_without_sorting(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"postcode,year\n0800,2015.0\n"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"year,postcode\n2016,0870\n"))
    collected_dfs, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected_dfs.append(df) or original_collect(df)
    )
    result = read_plain_csv(
        spark, str(tmp_path), StructType.fromDDL("postcode string, year int")
    )
    (headers_df,) = collected_dfs
    assert "Sort" not in headers_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(result) == [("0800", 2015), ("0870", 2016)]
