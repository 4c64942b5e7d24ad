"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each statement is stored in the `sql` directory of its query's package and named after the query
function. The statements express the business rules directly, without the scalability
optimizations in the Spark code, and the tests compare the results of the two implementations.

A statement declares its dependencies on the first line, for example `-- uses: a, b`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether query `name` has reference SQL. Model and sketch queries have none."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the SQL for `name`, inlining its dependencies as CTEs.

    The statement reads from views named after the input tables.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = (
        dep.strip() for dep in header.removeprefix(_USES_DIRECTIVE).split(",")
    )
    ctes = ",\n".join(f"{dep} AS (\n{load_statement(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
