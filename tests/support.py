"""Test helpers for comparing results and running each query's reference SQL."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridledger.queries import sql
from gridledger.sources.tables import SCHEMAS

_WKT_POINT_PATTERN = re.compile(r"POINT \((\S+) (\S+)\)")


def shared_data_dir(scale: str) -> str:
    """Return the shared input table directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def expected_rows(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql.statement(query_name)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    component = {node: {node} for node in nodes}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert _columns(actual) == _columns(expected)
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual = sorted(map(_normalize_row, actual), key=_sort_key)
    expected = sorted(map(_normalize_row, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub(r"large_|\[.*", "", str(field.type)))
        for field in table.schema
    ]


def _normalize_row(row: Sequence) -> tuple:
    """Convert WKT points and timestamps to a canonical form for comparison."""
    values = []
    for value in row:
        if isinstance(value, str) and (point := _WKT_POINT_PATTERN.fullmatch(value)):
            values.append(complex(*map(float, point.groups())))
        else:
            values.append(
                round(value.timestamp() * 1e6) if isinstance(value, datetime) else value
            )
    return tuple(values)


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (value is not None, value) for value in row if not isinstance(value, complex)
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, complex) and isinstance(wanted, complex):
        return _values_match(got.real, wanted.real) and _values_match(
            got.imag, wanted.imag
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
