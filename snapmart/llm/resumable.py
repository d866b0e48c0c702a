"""Checkpoint a sequence of long-running steps so that a restarted job resumes where it stopped.

Each attempt at a step writes to a new path and commits by writing `receipt.json` last. That file
records the step's lineage: a fingerprint of the input files, or the previous step's output path.
Incomplete attempts are therefore never read, and everything downstream of a changed input or a
rerun step is rebuilt. Superseded outputs are not deleted because they may still have readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.sources.files import Files


@dataclass(frozen=True)
class StepResult:
    """The output path, row count and lineage of a completed step."""

    step: str
    path: str
    rows: int
    built_from: str


class ResumableJob:
    """A job that starts from the tables at `inputs` and checkpoints each step in `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str, inputs: Sequence[str]):
        self._files = Files(spark, output_dir)
        self._folder = self._files.qualified(output_dir)
        self._inputs = _fingerprint(spark, inputs)
        self.receipts: list[StepResult] = []

    def step(self, name: str, write: Callable[[str], DataFrame]) -> StepResult:
        """Run the next step unless it is up to date. `write(path)` writes and returns a table."""
        built_from = self.receipts[-1].path if self.receipts else self._inputs
        checkpoint_path = f"{self._folder}/{name}/receipt.json"
        checkpoint = self._files.read_json(checkpoint_path)
        if (
            checkpoint
            and checkpoint["built_from"] == built_from
            and self._files.exists(checkpoint["path"])
        ):
            result = StepResult(**checkpoint)
        else:
            output_path = f"{self._folder}/{name}/{uuid.uuid4().hex}"
            result = StepResult(
                name, output_path, write(output_path).count(), built_from
            )
            self._files.write_json(checkpoint_path, asdict(result))
        self.receipts.append(result)
        return result


def _fingerprint(spark: SparkSession, table_paths: Sequence[str]) -> str:
    """Hash the tables' file paths, sizes and modification times without reading file contents."""
    files = spark.read.format("binaryFile").load(
        list(table_paths), recursiveFileLookup=True
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )
