"""Build and analyze a loan delinquency label store from monthly snapshots with Spark."""

from snapmart.parameters import LabelDefinition, month_starts
from snapmart.plans.backfill import backfill, catch_up
from snapmart.plans.layers import build_gold, build_silver, ingest_bronze
from snapmart.sources.lake import Lake
from snapmart.sources.loan_export import CsvExport

__all__ = [
    "CsvExport",
    "LabelDefinition",
    "Lake",
    "backfill",
    "build_gold",
    "build_silver",
    "catch_up",
    "ingest_bronze",
    "month_starts",
]
