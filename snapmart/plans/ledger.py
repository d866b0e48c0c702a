"""Append-only ledger of every valid correction a lake has received from batch or streaming jobs.

Corrections are written in numbered batches and partitioned by snapshot date. A silver snapshot's
manifest records the last batch applied, so pending corrections can be detected without reading any
rows. Every rebuild applies the corrections missing from its input, so none are lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapmart.functions.months import date_array
from snapmart.operators import corrections
from snapmart.schema import LOAN_MONTH_KEY, build_correction_feed_schema
from snapmart.sources.files import Files
from snapmart.sources.lake import Lake
from snapmart.sources.scratch import ScratchWorkspace
from snapmart.sources.snapshot_table import SnapshotManifest

# Broadcast threshold for corrected keys. Each key counts as its ID length plus a fixed overhead.
BROADCAST_BYTES = 64 * 2**20
_KEY_OVERHEAD_BYTES = 64

_BATCH_COLUMN = "ledger_batch"
_PARTITION_PREFIX = "snapshot_date="
_COMMIT_MARKER_PREFIX = "batch="


class CorrectionLedger:
    """The `bronze/corrections` table. A batch is committed once its commit marker is written."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._path = lake.path("bronze/corrections")
        self._notes = f"{self._path}/_batches"
        self._files = Files(lake.spark, self._path)
        batch_ids = map(
            int, self._files.partition_values(self._notes, _COMMIT_MARKER_PREFIX)
        )
        commit_markers = (
            self._files.read_json(self._note_path(n))
            for n in sorted(batch_ids, reverse=True)
        )
        self._note = next(
            filter(None, commit_markers), {"batch": 0, "latest": {}, "schema": None}
        )

    @property
    def latest(self) -> dict[date, int]:
        """The ID of the last batch with a winning correction, for each corrected snapshot."""
        return {
            date.fromisoformat(day): batch_id
            for day, batch_id in self._note["latest"].items()
        }

    def lacking(self, silver: Mapping[date, SnapshotManifest]) -> dict[date, int]:
        """Return the last applied batch ID for each snapshot with pending winning corrections."""
        applied_batches = {
            day: manifest.built_from.get("corrections", 0)
            for day, manifest in silver.items()
        }
        latest_batches = self.latest
        return {
            day: batch_id
            for day, batch_id in applied_batches.items()
            if batch_id < latest_batches.get(day, 0)
        }

    def read(self, dates: Iterable[date]) -> DataFrame:
        """Read all corrections for `dates` without listing files in other partitions."""
        return self._scan(self._stored(dates), self._schema())

    def winners(self, after: Mapping[date, int]) -> DataFrame:
        """Return the winning corrections added after the given batch ID for each snapshot.

        Earlier corrections are only needed for ranking, so only their keys and timestamps are read.
        """
        return _get_new_winning_corrections(self.read(after), after).drop(_BATCH_COLUMN)

    def add(self, valid_df: DataFrame) -> list[date]:
        """Append corrections not yet in the ledger and return the dates of all input rows."""
        batch_id = self._note["batch"] + 1
        latest_batches = self.latest
        batch = valid_df.withColumn(_BATCH_COLUMN, F.lit(batch_id))
        schema = self._schema(batch)
        dates = self._file(batch, schema)
        if not dates:
            return []

        changed_dates = [day for day in dates if day not in latest_batches]
        if previous_batches := {
            day: latest_batches[day] for day in dates if day in latest_batches
        }:
            ledger_df = self._scan(previous_batches, schema).select(
                *corrections.RANKING_COLUMNS, _BATCH_COLUMN
            )
            changed_dates += _get_snapshot_dates(
                _get_new_winning_corrections(ledger_df, previous_batches)
            )
        self._note = {
            "batch": batch_id,
            "latest": {
                **self._note["latest"],
                **{day.isoformat(): batch_id for day in changed_dates},
            },
            "schema": schema.jsonValue(),
        }
        self._files.write_json(self._note_path(batch_id), self._note)
        return dates

    def _file(self, batch: DataFrame, schema: StructType) -> list[date]:
        """Append the new rows in `batch` and return the snapshot dates of all its rows.

        The dates determine which partitions to deduplicate against. An empty ledger needs no
        deduplication, so the dates are observed during the write, avoiding an extra scan.
        """
        if not self._files.partition_values(self._path, _PARTITION_PREFIX):
            observation = Observation()
            self._append(
                batch.hint("rebalance", "snapshot_date").observe(
                    observation, _snapshot_dates_metric()
                )
            )
            return _get_snapshot_dates(observation)
        dates = _get_snapshot_dates(batch)
        if existing_dates := self._stored(dates):
            batch = batch.join(
                self._scan(existing_dates, schema), "correction_id", "left_anti"
            )
        if dates:
            self._append(batch.hint("rebalance", "snapshot_date"))
        return dates

    def _append(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy("snapshot_date").parquet(self._path)

    def _note_path(self, batch: int) -> str:
        return f"{self._notes}/{_COMMIT_MARKER_PREFIX}{batch}"

    def _schema(self, batch: DataFrame | None = None) -> StructType:
        """Merge the stored schema with that of `batch`, or use the default if neither exists."""
        stored_schema = (
            StructType.fromJson(self._note["schema"]) if self._note["schema"] else []
        )
        if batch is None and not stored_schema:
            empty_feed_df = self._spark.createDataFrame(
                [], build_correction_feed_schema()
            )
            batch = corrections.get_valid_corrections(empty_feed_df, []).withColumn(
                _BATCH_COLUMN, F.lit(0)
            )
        fields = [*stored_schema, *([] if batch is None else batch.schema.toNullable())]
        return StructType(
            list({field.name.lower(): field for field in fields}.values())
        )

    def _stored(self, dates: Iterable[date]) -> list[date]:
        partition_values = set(
            self._files.partition_values(self._path, _PARTITION_PREFIX)
        )
        return [day for day in dates if day.isoformat() in partition_values]

    def _scan(self, dates: Iterable[date], schema: StructType) -> DataFrame:
        partition_paths = [
            f"{self._path}/{_PARTITION_PREFIX}{day.isoformat()}" for day in dates
        ]
        if not partition_paths:
            return self._spark.range(0).to(schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*partition_paths).to(schema)


class WinningCorrections:
    """Winning corrections materialized for merging into a layer, with metrics observed on write."""

    def __init__(self, rows: DataFrame, workspace: ScratchWorkspace):
        observation = Observation()
        key_bytes = F.sum(F.octet_length("loan_id") + _KEY_OVERHEAD_BYTES).alias(
            "key_bytes"
        )
        self.rows = workspace.table(
            rows.observe(observation, key_bytes, _snapshot_dates_metric()), "winners"
        )
        self.dates = _get_snapshot_dates(observation)
        self._key_bytes = observation.get["key_bytes"] or 0

    def merged_into(self, target_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        """Return `target_df` with corrected keys replaced by `upserts_df`, partitioned for writing.

        Small key sets are broadcast so the target rows are rewritten without a shuffle. Large key
        sets use a shuffle join, after which the rows must be rebalanced by snapshot date.
        """
        if self._key_bytes > BROADCAST_BYTES:
            merged_df = corrections.replace_rows_by_key(
                target_df, self.rows, upserts_df
            )
            return merged_df.hint("rebalance", "snapshot_date")
        keys_df = F.broadcast(self.rows.select(*LOAN_MONTH_KEY))
        unchanged_df = target_df.join(keys_df, LOAN_MONTH_KEY, "left_anti").to(
            target_df.schema
        )
        rebalanced_df = upserts_df.hint("rebalance", "snapshot_date")
        return unchanged_df.unionByName(rebalanced_df, allowMissingColumns=True)


def apply_ledger_corrections(
    silver: DataFrame,
    ledger: CorrectionLedger,
    after: Mapping[date, int],
    types: Mapping[str, str],
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Apply to `silver` the winning corrections added after each snapshot's given batch ID."""
    if not after:
        return silver
    winning_corrections = WinningCorrections(ledger.winners(after), workspace)
    return winning_corrections.merged_into(
        silver, corrections.build_upsert_rows(winning_corrections.rows, types)
    )


def _snapshot_dates_metric() -> Column:
    """Return an aggregate of the distinct snapshot dates, to be observed during a write."""
    return F.collect_set("snapshot_date").cast("array<string>").alias("days")


def _get_snapshot_dates(rows: DataFrame | Observation) -> list[date]:
    """Return the sorted snapshot dates. An observed `_snapshot_dates_metric` avoids a scan."""
    if isinstance(rows, Observation):
        return sorted(map(date.fromisoformat, rows.get["days"]))
    return sorted(day for (day,) in rows.select("snapshot_date").distinct().collect())


def _get_new_winning_corrections(
    ledger_df: DataFrame, after: Mapping[date, int]
) -> DataFrame:
    if not any(after.values()):
        return corrections.get_latest_corrections(ledger_df)
    batch_id_by_date = F.map_from_arrays(date_array(after), F.lit(list(after.values())))
    is_new = F.col(_BATCH_COLUMN) > batch_id_by_date[F.col("snapshot_date")]
    previous_df = ledger_df.filter(~is_new).select(
        *corrections.RANKING_COLUMNS, _BATCH_COLUMN
    )
    candidates_df = ledger_df.filter(is_new).unionByName(
        previous_df, allowMissingColumns=True
    )
    return corrections.get_latest_corrections(candidates_df).filter(is_new)
