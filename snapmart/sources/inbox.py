"""Streaming file source for landing directories."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its modification time.

    By default, Spark silently skips files more than a week older than the newest one it has seen.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")
