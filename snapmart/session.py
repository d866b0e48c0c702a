"""SparkSession setup for the CLI and the tests.

These settings only affect performance. The library gives the same results on any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution sizes the output files and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_LOCAL_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Local files are cheap to open, so even a few megabytes are worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Without Hadoop's native library, every checksum file and every rename spawns a subprocess.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Use RocksDB because per-loan streaming state would outgrow the executor heap.
_CLUSTER_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("snapmart").config(map=_COMMON_CONFIG)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_CONFIG)
    spark = builder.config(map=config_overrides or {}).getOrCreate()
    sc = spark.sparkContext
    local_defaults = {"spark.sql.shuffle.partitions": sc.defaultParallelism}
    defaults = local_defaults if sc.master.startswith("local") else _CLUSTER_CONFIG
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
