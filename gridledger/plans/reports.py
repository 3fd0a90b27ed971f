"""Reporting and data quality checks shared by jobs."""

import logging

from pyspark.sql import DataFrame

from gridledger.storage.workspace import Workspace

log = logging.getLogger("gridledger")

_MAX_LOGGED_ROWS = 25


class DataCheckError(RuntimeError):
    """Raised when a job's input is invalid or its output is inconsistent."""


def write_report(workspace: Workspace, name: str, report: DataFrame) -> DataFrame:
    """Write the full report to a table, log its first rows, and return the stored table."""
    table = workspace.table(name)
    stored_report = table.replace(report)
    if log.isEnabledFor(logging.INFO):
        rows = stored_report.take(_MAX_LOGGED_ROWS + 1)
        lines = [
            ", ".join(f"{key}={value}" for key, value in row.asDict().items())
            for row in rows
        ]
        if len(rows) > _MAX_LOGGED_ROWS:
            lines[-1] = f"and more in {table.folder}"
        log.info("%s:\n  %s", name, "\n  ".join(lines or ["none"]))
    return stored_report


def require_same_count(operation: str, input_count: int, output_count: int) -> None:
    """Raise :class:`DataCheckError` if a join changed the row count."""
    if input_count != output_count:
        raise DataCheckError(
            f"{operation} turned {input_count} rows into {output_count}"
        )
