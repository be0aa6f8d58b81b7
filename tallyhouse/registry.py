"""Finds the named queries, and the SQL that states independently what each should return."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Offer a function of a session and a folder of input tables on the command line, under its name."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Every named query, in alphabetical order."""
    for package in ("plans", "streaming"):
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def load_reference_sql(name: str) -> str | None:
    """The DuckDB statement in ``<name>.sql``, or None where a result cannot be stated in SQL.

    ``${other}`` in a statement stands for the statement in ``other.sql``.
    """
    path = next(_PACKAGE_DIR.rglob(f"{name}.sql"), None)
    if path is None:
        return None
    return re.sub(
        r"\$\{(\w+)\}",
        lambda other: f"(\n{load_reference_sql(other[1])})",
        path.read_text("utf-8"),
    )
