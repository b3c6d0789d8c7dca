"""Registry of named queries and the reference SQL statements that specify their results.

A named query is a public function taking (spark, data_dir) in a package's ``queries`` module. If its
result can be expressed in SQL, ``sql/<name>.sql`` in the same package defines it in DuckDB's dialect,
over the exported tables. A ``$name`` placeholder expands to the statement of that name, as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = tuple(
    f"{__package__}.{name}"
    for name in ("plans", "streaming", "audits", "reports", "models")
)


def discover_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{package}.queries") for package in _PACKAGES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statement(name: str) -> str | None:
    """Return the named SQL statement with its subquery placeholders expanded, or None if it does not exist."""
    for package in _PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\$([a-z_]+)", _subquery, sql_file.read_text(encoding="utf-8")
            )
    return None


def _subquery(placeholder: re.Match) -> str:
    statement = load_sql_statement(placeholder[1])
    if statement is None:
        raise LookupError(f"no SQL statement is named {placeholder[1]}")
    return f"(\n{statement})"
