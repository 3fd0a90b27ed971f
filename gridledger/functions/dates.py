"""Date parsing and timestamp truncation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.functions.text import trim

_DAY_FIRST_PATTERN = r"\A(\d{1,2})([/-])(\d{1,2})\2(?!0000)(\d{4})\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

_SECONDS_PER_DAY = 86_400


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a day-first or ISO date: ``3/04/2015``, ``3-4-2015`` and ``2015-04-03`` are 3 April 2015.

    Invalid dates, two-digit years and other formats return null. Formats are detected by regex,
    so the result does not depend on the session's time parser policy.
    """
    trimmed = trim(text)
    year_first = F.regexp_replace(trimmed, _DAY_FIRST_PATTERN, "$4-$3-$1")
    return F.when(
        trimmed.rlike(f"{_DAY_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN}"),
        year_first.try_cast("date"),
    )


def truncate_to_utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month, regardless of the session time zone."""
    epoch_day = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_day), "month")
