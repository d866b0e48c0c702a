"""Predefined queries with the standard settings, each a function of `(spark, data_dir)`.

`data_dir` contains the loan system's tables. Queries write their output to a new directory under
`spark.checkpoint.dir`. To work on a persistent lake, call the jobs in `snapmart.plans` instead.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from snapmart.queries import (
    changes,
    labels,
    layers,
    models,
    portfolio,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (layers, changes, quality, labels, portfolio, models, streams)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def prepend_shared_views(statement: str) -> str:
    """Build a complete DuckDB query by prepending the views in `sql/shared_views.sql`."""
    views_sql = (
        files(__name__).joinpath("sql/shared_views.sql").read_text(encoding="utf-8")
    )
    return f"{views_sql}SELECT * FROM (\n{statement})"


def get_duckdb_sql(name: str) -> str | None:
    """Return the independent reference SQL for query `name`, or None if SQL cannot express it."""
    sql_file = files(__name__).joinpath(f"sql/{name}.sql")
    return (
        prepend_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
