"""Reporting periods: financial years that run from July to June."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class YearRange:
    """A range of reporting periods, from July of ``start_year`` to June of ``end_year``."""

    start_year: int = 2014
    end_year: int = 2024

    def __post_init__(self) -> None:
        if self.end_year <= self.start_year:
            raise ValueError(
                f"the end year ({self.end_year}) must be after the start year ({self.start_year})"
            )

    @property
    def start_years(self) -> range:
        """The calendar year in which each period starts."""
        return range(self.start_year, self.end_year)

    @property
    def end_years(self) -> range:
        """The calendar year in which each period ends, which is also its indicator year."""
        return range(self.start_year + 1, self.end_year + 1)

    def covers(self, start_year: Column) -> Column:
        """Return a predicate testing whether the period starting in ``start_year`` is in range."""
        return start_year.between(self.start_year, self.end_year - 1)


DEFAULT_YEARS = YearRange()

_selected_years = ContextVar("selected_years", default=DEFAULT_YEARS)


def selected_years() -> YearRange:
    """Return the year range currently used by the predefined queries."""
    return _selected_years.get()


@contextmanager
def select_years(years: YearRange) -> Iterator[None]:
    """Override the year range for predefined queries called inside the ``with`` block."""
    token = _selected_years.set(years)
    try:
        yield
    finally:
        _selected_years.reset(token)


def period_label(start_year: Column) -> Column:
    """Format the label of the period starting in ``start_year``, such as ``2014-15``."""
    end_year_suffix = F.substring((start_year + 1).cast("string"), -2, 2)
    return F.concat(start_year.cast("string"), F.lit("-"), end_year_suffix)


def period_columns(start_year: Column) -> list[Column]:
    """Build the label, start year, end year and ABS reference year columns for a period."""
    end_year = start_year + 1
    return [
        period_label(start_year).alias("reporting_period"),
        start_year.alias("reporting_year_start"),
        end_year.alias("reporting_year_end"),
        end_year.alias("abs_reference_year"),
    ]
