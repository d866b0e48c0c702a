"""A keyed merge-on-read table that a stream updates by writing only the changed rows."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapmart.sources.files import Files
from snapmart.sources.lake import Lake

_PARTITION_PREFIX = "batch_id="
_COMMIT_MARKER_FILE = "_published.json"


@dataclass(frozen=True)
class ChangeLog:
    """A change log at `monitors/<name>`, partitioned by batch and read as the latest row per `key`.

    Write cost scales with the number of changed rows rather than the table size. A full snapshot is
    written every `whole_every` batches, which bounds how far back readers scan. Writes are
    idempotent: a batch retried after a failure overwrites its own partition.
    """

    name: str
    key: str
    schema: str
    whole_every: int = 50

    def writer(
        self, lake: Lake, updates_df: DataFrame, output_mode: str = "update"
    ) -> DataStreamWriter:
        """Return a writer that commits each micro-batch of a streaming aggregation to the log."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_full_snapshot = output_mode == "complete" or batch_id == 0
            if not is_full_snapshot and batch_id % self.whole_every == 0:
                previous_df = self._changes(lake, before=batch_id)
                changes_df = batch_df.withColumn(
                    "batch_id", F.lit(batch_id)
                ).unionByName(previous_df)
                batch_df = self._newest(changes_df)
                is_full_snapshot = True
            batch_dir = f"{self._path(lake)}/{_PARTITION_PREFIX}{batch_id}"
            batch_df.write.mode("overwrite").parquet(batch_dir)
            Files(lake.spark, batch_dir).write_json(
                f"{batch_dir}/{_COMMIT_MARKER_FILE}", {"is_whole": is_full_snapshot}
            )

        return updates_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)

    def read(self, lake: Lake) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._newest(self._changes(lake))

    def _path(self, lake: Lake) -> str:
        return lake.path(f"monitors/{self.name}")

    def _changes(self, lake: Lake, before: float = math.inf) -> DataFrame:
        """Read the latest full snapshot and subsequent committed batches, with their `batch_id`."""
        path = self._path(lake)
        schema = f"{self.schema}, batch_id long"
        fs, batch_dirs = Files(lake.spark, path), []
        batch_ids = map(int, fs.partition_values(path, _PARTITION_PREFIX))
        for batch_id in sorted(batch_ids, reverse=True):
            batch_dir = f"{path}/{_PARTITION_PREFIX}{batch_id}"
            if batch_id < before and (
                commit_marker := fs.read_json(f"{batch_dir}/{_COMMIT_MARKER_FILE}")
            ):
                batch_dirs.append(batch_dir)
                if commit_marker["is_whole"]:
                    break
        if not batch_dirs:
            return lake.spark.createDataFrame([], schema)
        return (
            lake.spark.read.schema(schema).option("basePath", path).parquet(*batch_dirs)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes_df.columns if name not in (self.key, "batch_id")
        ]
        latest_values = F.max_by(F.struct(*value_columns), "batch_id")
        return (
            changes_df.groupBy(self.key)
            .agg(latest_values.alias("newest"))
            .select(self.key, "newest.*")
        )
