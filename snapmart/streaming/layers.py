"""Stateless streaming jobs that load source rows into the layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapmart.operators.bronze import build_bronze_rows
from snapmart.operators.labels import build_labels
from snapmart.operators.silver import transform_to_silver
from snapmart.parameters import STANDARD_LABEL, LabelDefinition
from snapmart.sources.lake import Lake
from snapmart.streaming.runs import start, await_queries


def stream_bronze(
    lake: Lake, source: DataFrame, dates: Sequence[date], *, every: str | None = None
) -> list[StreamingQuery]:
    """Append incoming rows with a snapshot date in `dates` to bronze."""
    writer = lake.bronze.append_stream(build_bronze_rows(source, dates))
    return [start(writer, lake, "bronze", every, dates=dates)]


def stream_labels(
    lake: Lake,
    source: DataFrame,
    dates: Sequence[date],
    definition: LabelDefinition = STANDARD_LABEL,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append incoming rows with a snapshot date in `dates` to silver, and their labels to gold.

    The source is read and parsed once. Gold consumes silver's committed batches, so each layer
    processes every row exactly once, regardless of where either query stopped. If `every` is unset,
    this call blocks until the silver query finishes, so that gold sees all available data.
    """
    settings = {"dates": dates, "label_def": definition.name}
    silver_writer = lake.silver.append_stream(
        transform_to_silver(build_bronze_rows(source, dates))
    )
    silver_query = start(silver_writer, lake, "silver", every, **settings)
    try:
        if not every:
            await_queries([silver_query])
        gold_writer = lake.gold.append_stream(
            build_labels(lake.silver.read_stream(), definition)
        )
        return [silver_query, start(gold_writer, lake, "gold", every, **settings)]
    except BaseException:
        silver_query.stop()
        raise
