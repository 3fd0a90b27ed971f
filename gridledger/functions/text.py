"""Trimming and case folding of free text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.vocabulary import MISSING_STATE

# All characters with the Unicode White_Space property. Spark's built-in trim only strips spaces.
WHITESPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_and_lower(text: ColumnOrName) -> Column:
    """Trim and lowercase text so that comparisons ignore padding and case."""
    return F.lower(trim(text))


def state_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a state code. Unknown codes are kept, and null becomes ``NAN``."""
    return F.coalesce(F.upper(trim(text)), F.lit(MISSING_STATE))


def has_text(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return F.coalesce(text, F.lit("")) != ""


def header_key(header: ColumnOrName) -> Column:
    """Turn a human header into a column name: ``Fuel Source (s)`` gives ``fuel_source_s``."""
    return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of a string, without padding."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns. Whitespace-only values are kept."""
    empty = F.lit("")
    return df.withColumns(
        {name: F.nullif(name, empty) for name, dtype in df.dtypes if dtype == "string"}
    )
