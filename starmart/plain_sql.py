"""Reference SQL defining each query's expected result, stored in ``sql/`` next to its module.

The SQL targets DuckDB, with one view per table in a data directory. Tests validate each query
against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def plain_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None if it cannot be expressed in SQL."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
