"""Directory layout of the lake's layers and auxiliary tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from snapmart.sources.snapshot_table import SnapshotTable


class Lake:
    """The bronze, silver and gold layers under `root`, a path on any file system Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bronze = SnapshotTable(spark, self.path("bronze/loan_snapshots"))
        self.silver = SnapshotTable(spark, self.path("silver/loan_snapshots"))
        self.gold = SnapshotTable(spark, self.path("gold/label_store"))

    @property
    def layers(self) -> dict[str, SnapshotTable]:
        """The layer tables keyed by name, in build order."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def path(self, table: str) -> str:
        """Return the full path of a table or directory in the lake, such as `bronze/deliveries`."""
        return f"{self.root}/{table}"

    def run_path(self, table: str) -> str:
        """Return a new timestamped partition path in `table` for this run's results."""
        return self.path(f"{table}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}")
