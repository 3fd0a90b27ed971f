"""Numeric parsing and aggregation helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName

# A plain cast would also accept Java-specific formats such as "1d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. Return null for anything else."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a number with optional thousands commas. Dashes and invalid values become null."""
    return parse_decimal(F.replace(text, F.lit(",")))


def is_populated(text: ColumnOrName) -> Column:
    """Check that a value is not null, empty or a ``-`` placeholder."""
    return ~F.coalesce(text, F.lit("")).isin("", "-")


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column with :func:`total`, keeping its name as the alias."""
    return [total(name).alias(name) for name in names]


def rounded_abs_diff(left: Column, right: Column) -> Column:
    """Return the absolute difference, rounded to ignore floating-point error."""
    return F.round(F.abs(left - right), 3)
