"""Test data builders for small DataFrames and in-memory files."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger.operators import cleaning
from gridledger.sources.tables import SCHEMAS

_MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def utc_datetime(
    year: int, month: int = 1, day: int = 1, hour: int = 0, minute: int = 0
) -> datetime:
    """Return a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


_DEFAULTS = {
    "facility_reports": {
        "source_file": "reports.csv",
        "reporting_year_start": 2020,
        "landed_at": utc_datetime(2022),
        "reporting_entity": "Alder Energy",
        "facility_name": "Alder Solar Farm",
        "row_type": "F",
        "state": "NSW",
        "primary_fuel": "Solar",
    },
    "station_register": {
        "source_file": "register.csv",
        "power_station_name": "Alder Solar Farm",
        "state": "NSW",
        "fuel_source_s": "Solar",
        "suspension_status": "Unsuspended",
    },
    "station_updates": {
        "changed_at": utc_datetime(2026),
        "withdrawn": False,
        "power_station_name": "Alder Solar Farm",
        "state": "NSW",
        "fuel_source_s": "Solar",
        "suspension_status": "Unsuspended",
    },
    "source_files": {
        "portal_id": 1,
        "dataset": "facilities",
        "file_name": "file.csv",
        "reporting_year_start": 2020,
        "landed_at": utc_datetime(2026),
    },
    "portal_pages": {"fetched_at": utc_datetime(2026), "http_status": 200},
    "geocode_responses": {
        "provider": "primary",
        "requested_at": utc_datetime(2026),
        "http_status": 200,
    },
    "match_reviews": {"reviewed_at": utc_datetime(2026)},
}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def raw(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a raw input DataFrame, filling in default values and sequential IDs starting at 1."""
    id_column = SCHEMAS[table].split()[0]
    defaults = _DEFAULTS.get(table, {})
    records = [
        {id_column: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return make_df(spark, SCHEMAS[table], records)


def facilities(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a cleaned facilities DataFrame from partial raw rows."""
    return cleaning.clean_facilities(raw(spark, "facility_reports", *rows))


def stations(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a cleaned stations DataFrame from partial raw rows."""
    return cleaning.clean_stations(raw(spark, "station_register", *rows))


def make_primary_response(
    latitude: object, longitude: object, status: str = "OK"
) -> str:
    """Build a JSON response body in the primary geocoding provider's format."""
    location = f'{{"lat": {latitude}, "lng": {longitude}}}'
    return f'{{"results": [{{"geometry": {{"location": {location}}}}}], "status": "{status}"}}'


def make_sheet_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Build worksheet row XML with inline strings, omitting cells that are None."""

    def make_row_xml(row_no: int, cells: Sequence[str | None]) -> str:
        cells_xml = "".join(
            f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for letter, text in zip(ascii_uppercase, cells)
            if text is not None
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    return "".join(
        make_row_xml(row_no, cells) for row_no, cells in enumerate(rows, start=1)
    )


def make_workbook(first_sheet_xml: str, shared_strings: str | None = None) -> bytes:
    """Build an XLSX file whose first sheet, given as row XML, is stored after a decoy sheet."""

    def make_relationships_xml(**targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONS}/{rel_type}" Target="{path}"/>'
            for rel_id, (rel_type, path) in targets.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    def make_worksheet_part(rows_xml: str) -> str:
        return f"<worksheet {_MAIN}><sheetData>{rows_xml}</sheetData></worksheet>"

    workbook_rels = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/data/z.xml"),
    }
    parts = {
        "_rels/.rels": make_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN} xmlns:r="{_RELATIONS}"><sheets>'
            '<sheet name="Z" sheetId="2" r:id="b"/><sheet name="A" sheetId="1" r:id="a"/>'
            "</sheets></workbook>"
        ),
        "xl/worksheets/sheet1.xml": make_worksheet_part(make_sheet_xml([["decoy"]])),
        "xl/data/z.xml": make_worksheet_part(first_sheet_xml),
    }
    if shared_strings is not None:
        workbook_rels["c"] = ("sharedStrings", "strings.xml")
        parts["xl/strings.xml"] = f"<sst {_MAIN}>{shared_strings}</sst>"
    parts["xl/_rels/workbook.xml.rels"] = make_relationships_xml(**workbook_rels)

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
