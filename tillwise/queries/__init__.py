"""Named queries: each takes ``(spark, store_dir)`` and returns a result DataFrame.

They run the reports and jobs with the standard ``settings`` and return monetary values as doubles.
Queries that also write output take an ``output_dir``, which defaults to scratch space.

Queries that can be expressed in plain SQL have a DuckDB equivalent in ``sql/<query>.sql``. The
tests use it as an independent reference implementation.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_duckdb_sql(query_name: str) -> str:
    """Load a query's DuckDB SQL, which expects views named after the files of a plain store.

    Each ``{{name}}`` placeholder expands to the statement of that name, e.g. from ``sql/shared``.
    """
    (path,) = _SQL_DIR.rglob(f"{query_name}.sql")
    template = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_duckdb_sql(match[1])})", template
    )


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have a DuckDB statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))
