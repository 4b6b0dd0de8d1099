"""Registry of the predefined queries and their reference SQL, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    actions,
    ads,
    categories,
    cohorts,
    estimates,
    gated_streams,
    open_streams,
    products,
    sessions,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    actions,
    ads,
    categories,
    cohorts,
    estimates,
    gated_streams,
    open_streams,
    products,
    sessions,
    warehouse,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or None if it has none."""
    constant_name = name.removesuffix("_sql").upper() + "_SQL"
    return getattr(inspect.getmodule(QUERIES[name]), constant_name, None)
