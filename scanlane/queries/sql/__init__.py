"""DuckDB SQL equivalents of the queries, as a check that shares no logic with the jobs.

Each `.sql` file reads the input tables as views of the same names. `{{part table}}` expands to
the subquery in `shared/part.sql`, with `$table` replaced by the given name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a SQL file and expand its shared subqueries."""
    return expand_subqueries(_read_sql_file(name))


def expand_subqueries(sql: str) -> str:
    """Recursively replace the placeholders in `sql` with the shared subqueries they reference."""

    def render_subquery(match: re.Match[str]) -> str:
        subquery_name, table = match.groups()
        return (
            "(\n"
            + expand_subqueries(
                _read_sql_file(f"shared/{subquery_name}").replace("$table", table)
            )
            + ")"
        )

    return re.sub(r"\{\{(\w+) ?(\w*)\}\}", render_subquery, sql)


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
