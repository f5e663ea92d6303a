"""Query discovery and lookup of each query's reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.ingest.queries",
    "plans.curate.queries",
    "plans.dashboard.queries",
    "plans.quality.queries",
    "plans.history.queries",
    "plans.trends.queries",
    "plans.performance.queries",
    "plans.models.queries",
    "streaming.queries",
    "plans.ingest.steps",
    "plans.curate.steps",
    "plans.dashboard.steps",
)


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions defined in the query modules, keyed by name."""
    modules = (import_module(f"viewmill.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL stored alongside a query, or None if the query has no exact SQL equivalent."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
