"""Reference queries in plain DuckDB SQL, used to independently verify the Spark jobs' results.

Statements refer to the input tables by name. A ``-- uses: a, b`` directive makes the statements
``a.sql`` and ``b.sql`` available as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _files()


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8")
    statements = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
