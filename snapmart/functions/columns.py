"""Helpers for referencing and combining columns."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a column by exact name, escaping any dots or backticks from a CSV header."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: list, data_type: str) -> Column:
    """Convert nested lists and dicts to a single array literal of type `data_type`."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def first_true_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or `otherwise` if none is true."""
    (name, condition), *rest = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in rest:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def join_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or "" if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def clip(value: Column, low: float, high: float | Column) -> Column:
    """Clip `value` to the range [`low`, `high`]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def array_sum(values: Column | str, data_type: str = "double") -> Column:
    """Sum an array's elements as `data_type`, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate `expr`.

    Spark pushes a filter below a projection by inlining the projected expressions, but does not
    push it below a generator. Use this for expensive expressions that cannot be pushed down to
    the scan anyway.
    """
    return F.explode(F.array(expr))
