"""Parsing of CSV files stored in a binary column into records and cells.

Spark's CSV reader applies one encoding and one header to every file in a scan. Here both vary by
file, so the files are decoded and split with column expressions, using a single plan for any
number of layouts. Possessive regex quantifiers keep matching time linear in the file size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.primitives.tasks import get_task_count

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,\r\n]*+'
_RECORD_PATTERN = rf"(?![\r\n]|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'

# Maximum records per file chunk. Chunks are distributed across tasks for parallel parsing.
RECORDS_PER_PIECE = 1000

# Windows-1252 differs from Latin-1 only in bytes 0x80-0x9F, five of which it leaves undefined.
_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_CP1252_DEFINED = {latin: windows for latin, windows in _CP1252.items() if windows}
_CP1252_UNDEFINED = "".join(latin for latin, windows in _CP1252.items() if not windows)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def detect_encoding(content: Column) -> Column:
    """Return the first of ``utf-8``, ``cp1252`` and ``latin-1`` that can decode every byte."""
    return (
        F.when(F.is_valid_utf8(content.cast("string")), "utf-8")
        .when(
            F.decode(content, "ISO-8859-1").rlike(f"[{_CP1252_UNDEFINED}]"), "latin-1"
        )
        .otherwise("cp1252")
    )


def decode(content: Column, encoding: Column) -> Column:
    """Decode bytes using the detected encoding, stripping a leading UTF-8 byte-order mark."""
    utf_8 = content.cast("string")
    latin_1 = F.decode(content, "ISO-8859-1")
    cp1252 = F.translate(
        latin_1, "".join(_CP1252_DEFINED), "".join(_CP1252_DEFINED.values())
    )
    return (
        F.when(encoding == "cp1252", cp1252)
        .when(encoding == "latin-1", latin_1)
        .when(utf_8.startswith(_BYTE_ORDER_MARK), F.substr(utf_8, F.lit(2)))
        .otherwise(utf_8)
    )


def _unquote(cell: Column) -> Column:
    """Unquote and unescape a quoted cell. Any text after the closing quote is kept as is."""
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    # Fast path: most quoted cells contain only the two enclosing quotes and need no regex.
    stripped = F.replace(cell, F.lit('"'))
    is_simple = cell.endswith('"') & (
        F.octet_length(cell) - F.octet_length(stripped) == 2
    )
    return (
        F.when(~cell.startswith('"'), cell)
        .when(is_simple, stripped)
        .otherwise(F.concat(unescaped, suffix))
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Explode ``file_bytes`` into numbered chunks (``piece``) of whole records, with ``encoding``.

    Chunks are contiguous, so an unclosed quote stops them from covering the whole file.
    """
    content, text = F.col("file_bytes"), F.col("text")
    chunk_pattern = (
        rf"\G[\r\n]*+(?:{_RECORD_PATTERN}(?:[\r\n]++|\z)){{1,{RECORDS_PER_PIECE}}}+"
    )
    matched_bytes = F.aggregate(
        "pieces", F.lit(0), lambda acc, chunk: acc + F.octet_length(chunk)
    )
    is_complete = matched_bytes == F.octet_length(text)
    chunks = F.posexplode_outer(F.when(is_complete, F.col("pieces"))).alias(
        "piece_no", "piece"
    )
    return (
        files.withColumn("encoding", detect_encoding(content))
        .withColumn("text", decode(content, F.col("encoding")))
        .withColumn("pieces", F.regexp_extract_all(text, F.lit(chunk_pattern), 0))
        .select(*files.drop("file_bytes").columns, "encoding", chunks)
    )


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse ``file_bytes`` into one row per record with ``encoding``, ``row_no`` and ``cells``.

    Empty lines are skipped. A file with an unclosed quote is treated as truncated and yields no
    records. A file with no records produces a single row with null ``row_no`` and ``cells``.
    """
    chunks = _split_into_chunks(files).repartition(
        get_task_count(files), "file_id", "piece_no"
    )
    records = F.regexp_extract_all("piece", F.lit(_RECORD_PATTERN), 0)
    cells = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    has_quotes = F.col("record").contains('"')
    cells = F.when(has_quotes, F.transform(cells, _unquote)).otherwise(
        F.split("record", ",")
    )
    return chunks.select(
        "*", F.posexplode_outer(records).alias("index", "record")
    ).select(
        *chunks.drop("piece_no", "piece").columns,
        (F.col("piece_no") * RECORDS_PER_PIECE + F.col("index") + 1).alias("row_no"),
        cells.alias("cells"),
    )
