"""Reference DuckDB SQL queries that the tests use to verify job results.

The queries are stored next to the jobs, in ``plans/sql`` and ``streaming/sql``, and read the input
tables by name. A ``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as CTEs with those
names.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str | None:
    path = next(Path(__file__).parent.glob(f"*/sql/**/{name}.sql"), None)
    return path and path.read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for names in _USES_PATTERN.findall(query):
        for name in names.split(", "):
            sql = _read_sql(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def equivalent_sql(job_name: str) -> str | None:
    """Return a self-contained reference query for a job, or None if it has no SQL equivalent."""
    query = _read_sql(job_name)
    if query is None or not (dependencies := _resolve_dependencies(query)):
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
