"""Look up built-in jobs by name, along with the reference SQL for their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from coverbook.queries import (
    current,
    history,
    loads,
    marts,
    models,
    portfolio,
    quality,
    refresh,
    reports,
    streams,
)

QUERY_MODULES = (
    loads,
    history,
    current,
    quality,
    refresh,
    marts,
    reports,
    portfolio,
    models,
    streams,
)
SQL_DIR = files(__package__) / "sql"
USES_DIRECTIVE = "-- uses:"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str | None:
    """Load the DuckDB SQL that reproduces a query on the dataset's tables with default parameters.

    Reads ``sql/<name>.sql``. Returns ``None`` if there is no exact single-statement equivalent.
    """
    path = SQL_DIR / f"{name}.sql"
    return with_shared_sql(path.read_text()) if path.is_file() else None


def with_shared_sql(query: str) -> str:
    """Prepend the CTEs from ``sql/shared`` listed in the query's ``-- uses:`` directive."""
    includes = [
        line.removeprefix(USES_DIRECTIVE).split()
        for line in query.splitlines()
        if line.startswith(USES_DIRECTIVE)
    ]
    ctes = [
        (SQL_DIR / "shared" / f"{name}.sql").read_text()
        for names in includes
        for name in names
    ]
    return f"WITH\n{', '.join(ctes)}SELECT * FROM (\n{query})" if ctes else query
