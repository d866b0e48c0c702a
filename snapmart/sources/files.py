"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API with the session's credentials, so they work on any path that
Spark can read.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """Client for small-file I/O and directory listings on the file system of `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def partition_values(self, table_path: str, prefix: str) -> list[str]:
        """List the partition values that follow `prefix`, or return [] if the table is missing."""
        if not self.exists(table_path):
            return []
        names = [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(table_path))
        ]
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def read_json(self, path: str) -> Any:
        """Parse a JSON file. Return None if it is missing or invalid, as after a partial write."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_json(self, path: str, content: dict | list) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
