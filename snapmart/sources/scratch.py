"""Scratch space for intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from snapmart.sources.files import Files


def _get_session_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path below `spark.checkpoint.dir` that nothing else uses."""
    return f"{_get_session_scratch_dir(spark)}/snapmart/{prefix}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as a scratch Parquet table, for reuse or to truncate a long lineage.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it is compressed,
    supports column pruning, and gives the join planner accurate size statistics.
    """
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


class ScratchWorkspace:
    """Context manager that provides a temporary directory for intermediate tables.

    The directory is deleted on exit, so results must be written elsewhere inside the `with` block.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._purpose = prefix
        self._folder: str | None = None

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *_: object) -> None:
        if self._folder:
            Files(self._spark, self._folder).remove(self._folder)

    def path(self, name: str) -> str:
        self._folder = self._folder or new_scratch_path(self._spark, self._purpose)
        return f"{self._folder}/{name}-{uuid.uuid4().hex}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize `df` as a table that is deleted with the workspace."""
        return write_table(df, self.path(name))
