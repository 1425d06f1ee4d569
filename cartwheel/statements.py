"""Reference DuckDB SQL for the queries. Each SQL file is named after its query and stored in the same package."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"


def has_sql_statement(query: Callable) -> bool:
    """Return whether the query has reference SQL. Approximate and model-based queries have none."""
    return _sql_file(query).is_file()


def statement(query: Callable) -> str:
    """Return the query's reference SQL, which reads from views named after the input tables."""
    return _sql_file(query).read_text(encoding="utf-8")
