"""Reference implementations of the queries in DuckDB SQL.

The statements favor readability over scalability, and the tests compare each query against its
reference statement. A SQL file can select from the input tables and from any other file by name.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all SQL statements."""
    entries = files(__name__).iterdir()
    return {
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Build a self-contained SQL statement that includes its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_sql_with_dependencies(name, names(), sql_by_name)
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_sql_with_dependencies(
    name: str, known_names: set[str], sql_by_name: dict[str, str]
) -> None:
    """Recursively add a file and its dependencies to ``sql_by_name`` in topological order."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for source in re.findall(r"\b(?:FROM|JOIN|PIVOT)\s+(\w+)", sql):
        if source in known_names and source not in sql_by_name:
            _collect_sql_with_dependencies(source, known_names, sql_by_name)
    sql_by_name[name] = sql
