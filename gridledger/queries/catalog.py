"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridledger.queries import (
    analytics,
    cleaning,
    files,
    geocoding,
    incremental,
    jobs,
    matching,
    panel,
    predictions,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    files,
    cleaning,
    matching,
    panel,
    analytics,
    geocoding,
    warehouse,
    jobs,
    incremental,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
