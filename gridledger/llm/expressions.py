"""Column expression helpers."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    A higher-order array function would otherwise re-evaluate it for every element.
    """
    return F.transform(F.array(value), body)[0]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, using only integer arithmetic."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding up, using only integer arithmetic."""
    return floor_div(dividend + divisor - 1, divisor)


def long_array(numbers: Iterable[int]) -> Column:
    """Build a constant array of one or more integers, sending them to the JVM in a single call."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")
