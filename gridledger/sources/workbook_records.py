"""Reader for the first sheet of ``.xlsx`` workbooks stored in a binary column.

Spark cannot read zip archives natively, so this step runs in Python on the executors.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from gridledger.primitives.tasks import register_module_by_value

register_module_by_value(__name__)

Cells = list[str | None]

_ROWS_PER_BATCH = 10_000

# Maximum sheet dimensions allowed by the XLSX format.
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384

# Exceptions that a truncated archive, a non-XLSX file or malformed XML can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_workbook_records(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the ``row_no`` and ``cells`` of each row in the first sheet.

    Cell positions are preserved, with null for skipped cells. An empty or corrupt file produces a
    single row with null ``row_no`` and ``cells``.
    """
    record_fields = [
        StructField("row_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
    return files_df.mapInArrow(
        _read_batches, StructType([*files_df.drop("file_bytes").schema, *record_fields])
    )


def _read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.drop_columns("file_bytes")
        rows = []
        for file_index, content in enumerate(batch["file_bytes"]):
            for row_no, cells in _read_first_sheet(content.as_py()) or [(None, None)]:
                rows.append((file_index, row_no, cells))
                if len(rows) == _ROWS_PER_BATCH:
                    yield _build_record_batch(file_metadata, rows)
                    rows = []
        if rows:
            yield _build_record_batch(file_metadata, rows)


def _build_record_batch(
    file_metadata: pa.RecordBatch, rows: list[tuple]
) -> pa.RecordBatch:
    file_indices, row_numbers, cells = zip(*rows)
    return (
        file_metadata.take(list(file_indices))
        .append_column("row_no", pa.array(row_numbers, pa.int32()))
        .append_column("cells", pa.array(cells, pa.list_(pa.string())))
    )


def _read_first_sheet(content: bytes) -> Iterable[tuple[int, Cells]]:
    """Return all rows of the first sheet, or no rows if the workbook is corrupt.

    Corruption may not surface until the last row, so a sheet larger than one batch is read twice:
    once to validate it, then again to stream its rows without buffering them.
    """
    rows = _iter_sheet_rows(content)
    try:
        first_batch = list(islice(rows, _ROWS_PER_BATCH))
        remaining_count = sum(1 for _ in rows)
    except _CORRUPT_FILE_ERRORS:
        return []
    return _iter_sheet_rows(content) if remaining_count else first_batch


def _iter_sheet_rows(content: bytes) -> Iterator[tuple[int, Cells]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, string_parts = _find_parts(archive)
        shared_strings = [
            _extract_text(item)
            for part in string_parts
            for item in _iter_elements(archive, part, "si")
        ]
        row_no = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_no = _check_bounds(int(row.get("r", row_no + 1)), _LAST_ROW)
            yield row_no, _parse_cells(row, shared_strings)


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> list[tuple[str, str, str]]:
    """Return the ID, type and target path of each relationship of a package part."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return [
        (
            rel.attrib["Id"],
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    ]


def _find_parts(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the paths of the first sheet in tab order and of any shared string tables."""
    workbook_part = {
        rel_type: path for _, rel_type, path in _read_relationships(archive, "")
    }["officeDocument"]
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_rel_id = [value for key, value in first_sheet.items() if key.endswith("}id")][
        0
    ]
    relationships = _read_relationships(archive, workbook_part)
    sheet_part = {rel_id: path for rel_id, _, path in relationships}[sheet_rel_id]
    return sheet_part, [
        path for _, rel_type, path in relationships if rel_type == "sharedStrings"
    ]


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield elements matching ``tag`` without keeping the whole document in memory."""
    with archive.open(part) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith(tag) and _local_name(element) == tag:
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate an element's plain text and rich text runs, skipping phonetic hints."""
    text = ""
    for child in element:
        tag = _local_name(child)
        if tag in ("v", "t"):
            text += child.text or ""
        elif tag in ("is", "r"):
            text += _extract_text(child)
    return text


def _parse_cells(row: ElementTree.Element, shared_strings: list[str]) -> Cells:
    values_by_col, col_no = {}, 0
    for cell in row:
        col_no = _check_bounds(
            _column_number(cell.get("r", "")) or col_no + 1, _LAST_COLUMN
        )
        text = _extract_text(cell)
        values_by_col[col_no] = (
            shared_strings[int(text)] if text and cell.get("t") == "s" else text
        )
    return [
        values_by_col.get(number)
        for number in range(1, max(values_by_col, default=0) + 1)
    ]


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference, e.g. 28 for ``AB7``."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter.upper()) - ord("A") + 1
    return number


def _check_bounds(number: int, upper_bound: int) -> int:
    if not 1 <= number <= upper_bound:
        raise ValueError(f"row or column {number} lies outside the sheet")
    return number
