"""Pure-Python reference readers for raw files, used to validate the Spark readers."""

import csv
import io
import re
import shutil
import zipfile
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq

from gridledger import vocabulary
from gridledger.sources.datasets import REQUIRED_COLUMNS

Grid = dict[tuple[int, int], str]

_EOF_SENTINEL = "end of the file"


def read_csv(content: bytes) -> tuple[str, Grid]:
    """Return a CSV file's detected encoding and its cells keyed by (row, column)."""
    for encoding in ("utf-8", "cp1252", "latin-1"):
        try:
            text = content.decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
            break
        except UnicodeDecodeError:
            continue
    *records, last_record = filter(
        None, csv.reader(io.StringIO(f"{text}\n{_EOF_SENTINEL}", newline=""))
    )
    if last_record != [_EOF_SENTINEL]:
        return encoding, {}
    return encoding, _drop_missing_cells(
        {
            (row_no, col_no): cell
            for row_no, record in enumerate(records, start=1)
            for col_no, cell in enumerate(record, start=1)
        }
    )


def read_workbook(content: bytes) -> Grid:
    """Return the cells of a workbook's first sheet. Supports at most 26 columns."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return {}

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def extract_text(element: minidom.Element) -> str:
        text_elements = element.getElementsByTagName(
            "t"
        ) or element.getElementsByTagName("v")
        return "".join(
            node.data
            for text_element in text_elements
            for node in text_element.childNodes
        )

    sheet_rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    shared_strings, cells = [], []
    for relation in find_elements("_rels/workbook.xml.rels", "Relationship"):
        if relation.getAttribute("Id") == sheet_rel_id:
            cells = find_elements(relation.getAttribute("Target"), "c")
        elif relation.getAttribute("Type").endswith("sharedStrings"):
            shared_strings = [
                extract_text(item)
                for item in find_elements(relation.getAttribute("Target"), "si")
            ]
    grid = {}
    for cell in cells:
        address = cell.getAttribute("r")
        text = extract_text(cell)
        value = shared_strings[int(text)] if cell.getAttribute("t") == "s" else text
        grid[int(address[1:]), ord(address[0]) - ord("@")] = value
    return _drop_missing_cells(grid)


def _drop_missing_cells(grid: Grid) -> Grid:
    return {
        position: cell
        for position, cell in grid.items()
        if cell not in vocabulary.NULL_VALUES
    }


def _normalize_header(header: str) -> str:
    return "_".join(re.findall("[a-z0-9]+", header.lower()))


@dataclass
class ReferenceFile:
    """A ``source_files`` row with lazily parsed file contents."""

    row: dict

    @property
    def is_workbook(self) -> bool:
        return self.row["file_name"].lower().endswith(".xlsx")

    @cached_property
    def grid(self) -> Grid:
        content = self.row["file_bytes"]
        return read_workbook(content) if self.is_workbook else read_csv(content)[1]

    @cached_property
    def header_row(self) -> int:
        for row_no in range(1, 11 if self.is_workbook else 1):
            names = {
                _normalize_header(cell)
                for (row, _), cell in self.grid.items()
                if row == row_no
            }
            if "facility_name" in names and names & {"reporting_entity", "state"}:
                return row_no
        return 1

    @cached_property
    def headers(self) -> dict[int, tuple[str, str, str]]:
        """Map each column index to its raw header, normalized header and column name."""
        cells = {
            col: cell
            for (row, col), cell in self.grid.items()
            if row == self.header_row
        }
        present_headers = set(map(_normalize_header, cells.values()))
        renames = dict(vocabulary.RESERVED_HEADERS)
        if self.row["dataset"] == "facilities":
            for column, aliases in vocabulary.FACILITY_HEADER_ALIASES.items():
                renames[
                    next(
                        (h for h in (column, *aliases) if h in present_headers), column
                    )
                ] = column
        return {
            col: (
                cell,
                _normalize_header(cell),
                renames.get(_normalize_header(cell), _normalize_header(cell)),
            )
            for col, cell in cells.items()
        }

    @cached_property
    def columns(self) -> dict[str, int]:
        """Map each column name to its index, keeping the leftmost for duplicate names."""
        return {
            header[2]: col for col, header in sorted(self.headers.items(), reverse=True)
        }

    @cached_property
    def lines(self) -> dict[int, dict]:
        row_numbers = sorted({row for row, _ in self.grid if row > self.header_row})
        return {
            row_no: {
                name: self.grid.get((row_no, col)) for name, col in self.columns.items()
            }
            for row_no in row_numbers
        }

    @cached_property
    def verdict(self) -> tuple[str, str | None, int | None]:
        """Return the validation status, missing columns and data row count."""
        dataset = self.row["dataset"]
        if not self.grid:
            return "unreadable" if self.row["file_bytes"] else "empty", None, None
        if missing_columns := set(REQUIRED_COLUMNS.get(dataset, ())) - set(
            self.columns
        ):
            return "missing_columns", ",".join(sorted(missing_columns)), None
        if dataset == "measures" and not set(map(str, range(2015, 2025))) & set(
            self.columns
        ):
            return "no_year_columns", None, None
        return "ok", None, len(self.lines)


def read_reference_files(data_dir: str) -> list[ReferenceFile]:
    """Read all files in the ``source_files`` table, ordered by ``file_id``."""
    table = pq.read_table(f"{data_dir}/source_files.parquet").sort_by("file_id")
    return [ReferenceFile(row) for row in table.to_pylist()]


class FileLines(NamedTuple):
    """An input table directory and a mapping from line ID to source (file ID, row number)."""

    data_dir: str
    origins: dict[int, tuple[int, int]]


def write_line_tables(data_dir: str, output_dir: Path) -> FileLines:
    """Copy the input tables and rebuild the three line tables from the raw files."""
    shutil.copytree(
        data_dir, output_dir, dirs_exist_ok=True, copy_function=shutil.copyfile
    )
    origins: dict[int, tuple[int, int]] = {}
    lines: dict[str, list[dict]] = {"facilities": [], "stations": [], "measures": []}
    for file in read_reference_files(data_dir):
        dataset = file.row["dataset"]
        if file.verdict[0] != "ok" or dataset not in lines:
            continue
        for row_no, cells in file.lines.items():
            line_id = len(origins) + 1
            origins[line_id] = (file.row["file_id"], row_no)
            line = {
                "row_type": "F",
                **cells,
                **{f"y{name}": cell for name, cell in cells.items()},
            }
            line |= dict.fromkeys(
                ("report_id", "register_id", "measure_row_id"), line_id
            )
            line["source_file"] = file.row["file_name"]
            line["reporting_year_start"] = file.row["reporting_year_start"]
            if dataset == "measures":
                line["state"] = file.row["state"]
            if dataset != "measures" or line["state"] is not None:
                lines[dataset].append(line)
    tables = ("facility_reports", "station_register", "state_measures")
    for table, rows in zip(tables, lines.values()):
        path = output_dir / f"{table}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
    return FileLines(str(output_dir), origins)
