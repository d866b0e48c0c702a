"""Build a label store that holds multiple label definitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from snapmart.concurrency import run_concurrently
from snapmart.functions.months import column_in_dates
from snapmart.operators.labels import (
    build_labels_per_definition,
    get_requested_definitions,
)
from snapmart.sources.files import Files
from snapmart.sources.snapshot_table import overwrite_partitions

_PARTITION_COLUMNS = ("label_def", "snapshot_date")


def build_label_sets(
    silver_df: DataFrame, requests_df: DataFrame, dates: Sequence[date], path: str
) -> DataFrame:
    """Overwrite the requested labels for `dates` in the store at `path` and return the store.

    Silver is read once for all definitions. Other definitions and dates are left unchanged, and a
    requested partition that no longer has labels is emptied.
    """
    spark = silver_df.sparkSession
    labels_df = build_labels_per_definition(
        silver_df.filter(column_in_dates("snapshot_date", dates)), requests_df
    )
    observation = Observation()
    overwrite_partitions(
        labels_df.hint("rebalance", *_PARTITION_COLUMNS).observe(
            observation,
            F.collect_set(F.concat_ws("/", *_PARTITION_COLUMNS)).alias("written"),
        ),
        path,
        *_PARTITION_COLUMNS,
    )
    written_partitions = set(observation.get["written"])
    fs = Files(spark, path)
    stored_definitions = fs.partition_values(path, "label_def=")
    replaced_definitions_df = get_requested_definitions(requests_df).filter(
        F.col("label_def").isin(stored_definitions)
    )
    stale_partition_paths = [
        f"{path}/label_def={name}/snapshot_date={day}"
        for (name,) in replaced_definitions_df.select("label_def").collect()
        for day in dates
        if f"{name}/{day}" not in written_partitions
    ]
    empty_df = labels_df.drop(*_PARTITION_COLUMNS).limit(0)
    run_concurrently(
        spark,
        lambda partition_path: empty_df.write.mode("overwrite").parquet(partition_path),
        filter(fs.exists, stale_partition_paths),
    )
    return spark.read.schema(labels_df.schema).parquet(path).select(labels_df.columns)
