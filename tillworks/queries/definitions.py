"""Reference definitions of the queries in plain DuckDB SQL, used by tests to verify the results.

The statements in `sql/` read views named after the input tables. A `{name}` placeholder expands
to the statement of that name in `sql/` or `sql/shared/`.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def definition_sql(name: str) -> str:
    """Return the SQL for `name`, with placeholders recursively expanded into subqueries."""
    query_path = _SQL_DIR / f"{name}.sql"
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    template = (query_path if query_path.is_file() else shared_path).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{definition_sql(match[1])})", template
    )
