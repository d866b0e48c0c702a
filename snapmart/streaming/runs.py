"""Start streaming queries and wait for them to terminate."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapmart.sources.files import Files
from snapmart.sources.lake import Lake


class SettingsMismatchError(ValueError):
    """A stream was restarted with settings that differ from those that produced its output."""


def get_checkpoint_dir(lake: Lake, job: str) -> str:
    """Return the directory holding the checkpoint and settings a streaming job needs to resume."""
    return lake.path(f"progress/{job}")


def start(
    writer: DataStreamWriter,
    lake: Lake,
    job: str,
    every: str | None,
    dates: Iterable[date],
    **settings: str | int,
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval, such as `10 minutes`.

    Without `every`, the query processes the available data and stops, which suits scheduled runs.

    A stream never reprocesses a file, so changing `dates` or `settings` would miss rows it already
    skipped or mix incompatible results. Such a restart raises `SettingsMismatchError`.
    """
    settings = {"dates": sorted({day.isoformat() for day in dates}), **settings}
    settings_path = f"{get_checkpoint_dir(lake, job)}/settings.json"
    fs = Files(lake.spark, settings_path)
    if (saved_settings := fs.read_json(settings_path)) is None:
        fs.write_json(settings_path, settings)
    elif changed_keys := [
        name for name, value in settings.items() if saved_settings.get(name) != value
    ]:
        raise SettingsMismatchError(
            f"the {job} stream began with other {' and '.join(changed_keys)}: continue with those in "
            f"{settings_path}, or stream into a new lake"
        )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{get_checkpoint_dir(lake, job)}/checkpoint"
    ).start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
