"""Reference SQL queries for cross-checking job results on a second engine.

A `NAME.sql` file next to a job's module defines its expected result for the default arguments.
Queries use the DuckDB dialect, read views named after the tables and assume a UTC session.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent


def sql_statements() -> dict[str, str]:
    """Return all available reference queries, keyed by job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
    }
