"""DuckDB SQL reference implementations of the queries, over views named after the input tables.

Each file is a single SELECT, written for clarity rather than performance. A `-- uses: a, b` line
declares dependencies on other files, which are included as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL file `name` as a self-contained statement."""
    return expand_dependencies(_read_sql_file(name))


def expand_dependencies(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    dependencies = _find_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _find_dependencies(query: str) -> dict[str, str]:
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for name in line.split(", "):
            sql = _read_sql_file(name)
            dependencies |= {**_find_dependencies(sql), name: sql}
    return dependencies


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
