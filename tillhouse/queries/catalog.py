"""Registry of built-in queries, keyed by name, for the CLI and other tools."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    baskets,
    cleaning,
    customers,
    estimates,
    exports,
    incremental,
    products,
    returns,
    segments,
    streams,
    summaries,
    trends,
    upkeep,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    warehouse,
    exports,
    cleaning,
    summaries,
    segments,
    customers,
    returns,
    trends,
    products,
    baskets,
    estimates,
    incremental,
    streams,
    upkeep,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def sql_definition(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
