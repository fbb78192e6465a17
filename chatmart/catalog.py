"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "warehouse",
    "audits",
    "reports",
    "network",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (import_module(f"chatmart.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of the query with default parameters, or None if there is none.

    The SQL files are in the `sql` directory of the query's package. They are reference implementations
    written for simplicity rather than scale, and the tests compare each query against its reference.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
