"""Loan book access for queries, backed by a directory of source tables, a lake or both."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators.bronze import build_bronze_rows
from snapmart.operators.panel import loan_months
from snapmart.operators.silver import transform_to_silver
from snapmart.parameters import STANDARD_MONTHS, month_starts
from snapmart.plans.backfill import backfill
from snapmart.plans.layers import build_silver_from_source
from snapmart.sources.lake import Lake
from snapmart.sources.loan_export import write_csv
from snapmart.sources.scratch import new_scratch_path


class LoanBook:
    """Access to the Parquet tables `<data_dir>/<name>.parquet`. See the README for their schemas.

    If `data_dir` is also the root of a lake, `bronze`, `silver` and `panel` read its stored monthly
    snapshots. Otherwise they are lazy views of the source, so a report parses only the columns that
    it needs. The methods ending in `_lake` build layers in a new scratch lake.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.source = self.path("loan_snapshots")

    @cached_property
    def lake(self) -> Lake | None:
        """The lake in `data_dir`, or None if it has no monthly silver snapshots."""
        lake = Lake(self.spark, self.data_dir)
        return lake if any(day.day == 1 for day in lake.silver.dates()) else None

    @cached_property
    def months(self) -> tuple[date, ...]:
        """The reporting months: the stored lake's date range, or `STANDARD_MONTHS` by default."""
        if self.lake is None:
            return STANDARD_MONTHS
        stored_months = [day for day in self.lake.silver.dates() if day.day == 1]
        return month_starts(stored_months[0], stored_months[-1])

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def snapshots(self) -> DataFrame:
        return self.table("loan_snapshots")

    def corrections(self) -> DataFrame:
        return self.table("loan_corrections")

    def deliveries(self) -> tuple[DataFrame, DataFrame]:
        """Return the redelivered files and their lines."""
        return self.table("snapshot_deliveries"), self.table("delivery_lines")

    def csv_export(self) -> str:
        """Write the snapshots in the loan system's CSV export format and return the directory."""
        return write_csv(self.snapshots(), new_scratch_path(self.spark, "export"))

    def bronze(self) -> DataFrame:
        if self.lake and self.lake.bronze.dates():
            return self.lake.bronze.read(self.months)
        return build_bronze_rows(self.snapshots(), self.months)

    def silver(self) -> DataFrame:
        return (
            self.lake.silver.read(self.months)
            if self.lake
            else self.uncorrected_silver()
        )

    def uncorrected_silver(self) -> DataFrame:
        return transform_to_silver(self.bronze())

    def panel(self) -> DataFrame:
        return loan_months(self.silver())

    def empty_lake(self) -> Lake:
        return Lake(self.spark, new_scratch_path(self.spark, "lake"))

    def silver_lake(self) -> Lake:
        """Build a scratch lake with only the silver layer, for jobs that read nothing else."""
        lake = self.empty_lake()
        build_silver_from_source(lake, self.source, self.months)
        return lake

    def backfilled_lake(self) -> Lake:
        """Build a scratch lake with bronze, silver and gold layers."""
        lake = self.empty_lake()
        backfill(lake, self.source, self.months[0], self.months[-1])
        return lake
