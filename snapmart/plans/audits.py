"""Audit jobs that reconcile row counts and quarantine invalid records."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.columns import sum_if
from snapmart.functions.delinquency import is_bad
from snapmart.functions.months import column_in_dates
from snapmart.operators.bronze import build_bronze_rows
from snapmart.operators.ledger_quality import (
    find_rule_violations,
    find_duplicate_keys,
    summarize_rule_violations,
)
from snapmart.operators.spine import (
    get_rejected_requests,
    expand_requests_to_months,
    build_date_spine,
)
from snapmart.parameters import BAD_DPD_THRESHOLD
from snapmart.plans.layers import SnapshotReport
from snapmart.sources.lake import Lake
from snapmart.sources.scratch import materialize, write_table

log = logging.getLogger(__name__)


def _union_layers(
    layer_dfs: Mapping[str, DataFrame], *columns: str | Column
) -> DataFrame:
    """Union `snapshot_date` and `columns` across layers, so that one job can count them all."""
    tagged_dfs = [
        df.select(F.lit(name).alias("layer"), "snapshot_date", *columns)
        for name, df in layer_dfs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_label_store(lake: Lake) -> DataFrame:
    """Read the full label store and log its row count, computed from the data files."""
    labels_df = lake.gold.read()
    log.info("the label store holds %d rows", labels_df.count())
    return labels_df


def reconcile_counts(
    lake: Lake, source_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count rows in the source and each layer per snapshot, with a grand total under `all`.

    Counts come from the data files rather than the receipts, to expose missing or unexpected files.
    """
    layer_dfs = {"source": build_bronze_rows(source_df, dates)}
    layer_dfs.update({name: table.read(dates) for name, table in lake.layers.items()})
    log.info(
        "label store columns: %s", ", ".join(map(" ".join, layer_dfs["gold"].dtypes))
    )
    counts_df = _union_layers(layer_dfs).groupBy("layer", "snapshot_date").count()
    return (
        build_date_spine(lake.spark, dates)
        .join(counts_df, "snapshot_date", "left")
        .withColumn("snapshot", F.col("snapshot_date").cast("string"))
        .rollup("snapshot")
        .agg(
            *[
                sum_if(F.col("layer") == name, "count").alias(f"{name}_rows")
                for name in layer_dfs
            ]
        )
        .fillna({"snapshot": "all"})
    )


def audit_run(
    lake: Lake, report: Sequence[SnapshotReport], dpd_threshold: int = BAD_DPD_THRESHOLD
) -> DataFrame:
    """Report the backfill action and current total and bad row counts per layer and snapshot."""
    dates = sorted({entry.snapshot_date for entry in report})
    bad_conditions = {
        "bronze": F.lit(False),
        "silver": is_bad(dpd_threshold),
        "gold": F.col("label") == 1,
    }
    layer_dfs, action_dfs = {}, {}
    for name, table in lake.layers.items():
        built_dates = [
            day
            for layer, day, action, _ in report
            if (layer, action) == (name, "built")
        ]
        action = F.when(
            column_in_dates("snapshot_date", built_dates), "built"
        ).otherwise("kept")
        action_dfs[name] = build_date_spine(lake.spark, dates).withColumn(
            "action", action
        )
        layer_dfs[name] = table.read(dates).withColumn("bad", bad_conditions[name])
    counts_df = (
        _union_layers(layer_dfs, "bad")
        .groupBy("layer", "snapshot_date")
        .agg(F.count("*").alias("row_count"), F.count_if("bad").alias("bad_count"))
    )
    return (
        _union_layers(action_dfs, "action")
        .join(counts_df, ["layer", "snapshot_date"], "left")
        .fillna(0)
        .withColumn("bad_count", F.when(F.col("layer") != "bronze", F.col("bad_count")))
    )


def check_silver(silver_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Copy rule violations to `quarantine_path` and count them per snapshot and rule."""
    # Materialize the duplicate keys so Spark can broadcast them if small, or split them if not.
    duplicate_keys_df = materialize(find_duplicate_keys(silver_df), "repeated-keys")
    return summarize_rule_violations(
        silver_df,
        write_table(
            find_rule_violations(silver_df, duplicate_keys_df), quarantine_path
        ),
    )


def plan_requests(requests_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Expand backfill requests into months and write invalid requests to `quarantine_path`."""
    rejected_count = write_table(
        get_rejected_requests(requests_df), quarantine_path
    ).count()
    if rejected_count:
        log.warning(
            "rejected %d backfill requests, see %s", rejected_count, quarantine_path
        )
    return expand_requests_to_months(requests_df)
