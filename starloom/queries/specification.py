"""Reference implementations of the queries, written in DuckDB SQL over the raw tables.

The statements favour obvious correctness over speed, and the tests compare the Spark jobs against
them. A statement may depend on the results of others, which it declares in ``-- uses:`` lines. An
entry ``result as table`` substitutes that result for a raw table in subsequent entries.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL specification exists for the named result."""
    return (SQL_DIR / f"{name}.sql").is_file()


def build_sql_spec(name: str) -> str:
    """Build a self-contained SQL statement for a result, with its dependencies as CTEs."""
    dependencies = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of all transitive dependencies, keyed by alias, in topological order."""
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE):
        for entry in line.split(", "):
            spec, _, alias = entry.partition(" as ")
            dependencies |= _resolve_dependencies(spec) | {
                alias or spec: _read_sql(spec)
            }
    return dependencies
