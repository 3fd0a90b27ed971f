"""Address strings for geocoding requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions import ColumnOrName
from gridledger.functions.text import trim
from gridledger.vocabulary import COUNTRY, PLACE_NAME_STOPWORDS


def place_name(name: ColumnOrName) -> Column:
    """Extract the place name by removing stopwords from a site name. Null if nothing remains.

    ``Alder LFG Power Station`` becomes ``alder``. Stopwords are removed even inside longer words,
    because the result must match existing geocode cache keys.
    """
    text = F.lower(name)
    for stopword in PLACE_NAME_STOPWORDS:
        text = F.replace(text, F.lit(stopword))
    return F.nullif(trim(text), F.lit(""))


def format_address(
    place: ColumnOrName, state_name: ColumnOrName | None = None
) -> Column:
    """Format as ``place, state, country`` or ``place, country``. Null if ``place`` is null."""
    state_parts = [] if state_name is None else [F.lit(", "), state_name]
    return F.concat(place, *state_parts, F.lit(f", {COUNTRY}"))


def build_in_state_addresses(
    name: ColumnOrName, state_name: ColumnOrName
) -> list[Column]:
    """Build a site's state-qualified addresses: full name first, then place name."""
    return [
        format_address(name, state_name),
        format_address(place_name(name), state_name),
    ]


def build_ranked_addresses(
    name: ColumnOrName,
    state_name: ColumnOrName,
    preferred_name: ColumnOrName | None = None,
) -> Column:
    """Build an array of distinct candidate addresses for a site, from most to least specific.

    If given, ``preferred_name`` (e.g. the name of a confirmed station) is tried first.
    """
    preferred = (
        []
        if preferred_name is None
        else build_in_state_addresses(preferred_name, state_name)
    )
    addresses = [
        *preferred,
        *build_in_state_addresses(name, state_name),
        format_address(place_name(name)),
    ]
    return F.array_distinct(F.array_compact(F.array(*addresses)))
