"""Loader for the DuckDB reference queries that define each job's expected output.

Each query is stored in a ``.sql`` file next to its job and is written for clarity, not speed.
A ``${name}`` placeholder expands to the query of that name, as a subquery.

The queries detect NaN with ``isfinite``. Parquet min/max statistics exclude NaN, so DuckDB may
wrongly infer from them that ``isnan`` is never true.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return the query with placeholders expanded. It expects views named after the sources."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
