"""A Parquet table partitioned by snapshot date, with each partition overwritten independently."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from snapmart.concurrency import run_concurrently
from snapmart.functions.months import column_in_dates
from snapmart.sources.files import Files
from snapmart.sources.inbox import create_file_stream_reader

log = logging.getLogger(__name__)

_PARTITION_PREFIX = "snapshot_date="
_MANIFEST_FILE = "_receipt.json"
_STREAM_SCHEMA_FILE = "_stream_schema.json"


class MissingSnapshotError(LookupError):
    """Raised when a snapshot is missing or only partially written."""


@dataclass(frozen=True)
class SnapshotManifest:
    """Metadata that marks a snapshot as complete, like a per-partition `_SUCCESS` file.

    `version` changes on every write. `built_from` records the snapshot's inputs, so that stale
    snapshots can be detected.
    """

    rows: int
    version: str
    built_from: dict
    schema: dict

    def covers(self, inputs: Mapping) -> bool:
        """Return whether every entry in `inputs` matches the value recorded in `built_from`."""
        return all(self.built_from.get(name) == value for name, value in inputs.items())


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Dynamically overwrite the partitions present in `rows`, committing once the job succeeds."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def _snapshot_row_count(day: date) -> Column:
    """Build an aggregate that counts the rows in the snapshot for `day`, aliased to that date."""
    # Avoid `count_if`: to observe it, Spark copies each row to add a column per date, then again
    # to drop those columns.
    return F.expr(f"count(IF(snapshot_date = DATE'{day}', 1, NULL)) AS `{day}`")


class SnapshotTable:
    """A lake layer stored as plain Parquet, with the extra metadata needed for backfills.

    A partitioned write cannot distinguish an empty snapshot from a missing or partially written
    one. A manifest is therefore written to each partition after its data, and is removed whenever
    Spark overwrites the partition. Concurrent writes to the same snapshot are not supported.

    A table is written by either `replace` or `append_stream`, never both.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = Files(spark, path)
        self._stream_schema = f"{path}/{_STREAM_SCHEMA_FILE}"

    def folder(self, day: date) -> str:
        """Return the partition directory for `day`."""
        return f"{self.path}/{_PARTITION_PREFIX}{day.isoformat()}"

    def is_streamed(self) -> bool:
        """Return whether the table is written by `append_stream`."""
        return self._files.exists(self._stream_schema)

    def dates(self) -> list[date]:
        """List all partition dates in ascending order, including incomplete snapshots."""
        partition_values = self._files.partition_values(self.path, _PARTITION_PREFIX)
        return [date.fromisoformat(value) for value in partition_values]

    def receipts(
        self, dates: Iterable[date] | None = None
    ) -> dict[date, SnapshotManifest]:
        """Return the manifests of completed snapshots, oldest first, limited to `dates` if set."""
        stored_dates = set(self.dates())
        selected_dates = (
            stored_dates if dates is None else stored_dates.intersection(dates)
        )
        manifests = {}
        for day in sorted(selected_dates):
            if content := self._files.read_json(f"{self.folder(day)}/{_MANIFEST_FILE}"):
                manifests[day] = SnapshotManifest(**content)
            else:
                log.warning("%s is unfinished", self.folder(day))
        return manifests

    def require(self, dates: Iterable[date]) -> dict[date, SnapshotManifest]:
        """Return the manifests for `dates`; raise MissingSnapshotError unless all are complete."""
        dates = set(dates)
        manifests = self.receipts(dates)
        if missing_dates := sorted(dates - manifests.keys()):
            formatted_dates = ", ".join(day.isoformat() for day in missing_dates)
            raise MissingSnapshotError(
                f"{self.path} has no completed snapshot for {formatted_dates}"
            )
        return manifests

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the snapshots for `dates`, or all completed snapshots, with a merged schema."""
        if self.is_streamed():
            return self._read_streamed(dates)
        return self.scan(self.receipts() if dates is None else self.require(dates))

    def scan(self, manifests: Mapping[date, SnapshotManifest]) -> DataFrame:
        """Read the snapshots described by `manifests`.

        Only their partition directories are listed. The schema is merged from the manifests, which
        avoids reading every Parquet footer as `mergeSchema` would.
        """
        if not manifests:
            raise MissingSnapshotError(f"{self.path} has no completed snapshot to read")
        fields = {}
        for manifest in manifests.values():
            for field in StructType.fromJson(manifest.schema):
                if (
                    fields.setdefault(field.name.lower(), field).dataType
                    != field.dataType
                ):
                    raise ValueError(
                        f"snapshots of {self.path} differ in the type of {field.name}"
                    )
        schema = StructType(list(fields.values()))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, manifests)).to(schema)

    def replace(
        self,
        rows: DataFrame,
        dates: Iterable[date],
        built_from: Mapping[date, dict] | None = None,
    ) -> dict[date, int]:
        """Overwrite the snapshots for `dates` with `rows` and return the row count per date.

        A single job writes all snapshots and collects their row counts. A date with no rows gets an
        empty snapshot. Rows outside `dates` are ignored, so other snapshots are never modified.
        """
        if self.is_streamed():
            raise ValueError(
                f"{self.path} is fed by a stream, so its snapshots cannot be replaced"
            )
        dates = sorted(set(dates))
        if not dates:
            return {}
        observation = Observation()
        count_exprs = [_snapshot_row_count(day) for day in dates]
        filtered_df = rows.filter(column_in_dates("snapshot_date", dates))
        overwrite_partitions(
            filtered_df.observe(observation, *count_exprs), self.path, "snapshot_date"
        )
        counts = {
            date.fromisoformat(day): count for day, count in observation.get.items()
        }

        empty_df = rows.drop("snapshot_date").limit(0)
        run_concurrently(
            self.spark,
            lambda day: empty_df.write.mode("overwrite").parquet(self.folder(day)),
            [day for day in dates if counts[day] == 0],
        )

        version = uuid.uuid4().hex
        schema = rows.schema.toNullable().jsonValue()
        for day in dates:
            manifest = SnapshotManifest(
                counts[day], version, (built_from or {}).get(day, {}), schema
            )
            self._files.write_json(
                f"{self.folder(day)}/{_MANIFEST_FILE}", asdict(manifest)
            )
            log.info("wrote %d rows to %s", counts[day], self.folder(day))
        return counts

    def append_stream(self, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row to its snapshot exactly once, even if late.

        Streamed snapshots are never final, so they have no manifests. Instead, Spark's file sink
        logs the files of committed batches, and readers of the table root see only those files.
        Each micro-batch is rebalanced by snapshot date to limit the number of output files.
        """
        if not self.is_streamed() and self.receipts():
            raise ValueError(
                f"{self.path} holds backfilled snapshots, which a stream would hide"
            )
        self._files.write_json(
            self._stream_schema, rows.schema.toNullable().jsonValue()
        )
        writer = rows.hint("rebalance", "snapshot_date").writeStream.partitionBy(
            "snapshot_date"
        )
        return writer.format("parquet").option("path", self.path)

    def read_stream(self) -> DataFrame:
        """Read the rows committed by `append_stream` as a streaming DataFrame."""
        stored_schema = StructType.fromJson(self._files.read_json(self._stream_schema))
        # The partition column comes last in every batch, even if no partition directory exists yet.
        fields = sorted(stored_schema, key=lambda field: field.name == "snapshot_date")
        return create_file_stream_reader(self.spark, StructType(fields)).parquet(
            self.path
        )

    def _read_streamed(self, dates: Iterable[date] | None) -> DataFrame:
        schema = StructType.fromJson(self._files.read_json(self._stream_schema))
        df = self.spark.read.schema(schema).parquet(self.path).to(schema)
        return (
            df if dates is None else df.filter(column_in_dates("snapshot_date", dates))
        )
