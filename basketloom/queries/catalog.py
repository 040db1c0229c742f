"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketloom.queries import (
    baskets,
    estimates,
    graph,
    itemsets,
    learning,
    loading,
    ratings,
    reports,
    similarity,
    streams,
    words,
)

_MODULES = (
    reports,
    loading,
    ratings,
    words,
    baskets,
    itemsets,
    similarity,
    estimates,
    streams,
    graph,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_of(query_name: str) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
