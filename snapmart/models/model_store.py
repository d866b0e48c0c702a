"""Save and load fitted Spark ML models with their training metadata and evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from snapmart.sources.files import Files

log = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, model: MLWritable, metadata: dict, path: str
) -> None:
    """Save `model` and its `metadata` under `path`, which must not already contain a model."""
    model.save(f"{path}/model")
    Files(spark, path).write_json(f"{path}/card.json", metadata)


def load_model(spark: SparkSession, model_class: type, path: str) -> tuple:
    """Load the model and metadata that `save_model` wrote under `path`."""
    return model_class.load(f"{path}/model"), Files(spark, path).read_json(
        f"{path}/card.json"
    )


def save_metrics(spark: SparkSession, metrics: dict, path: str) -> None:
    """Log out-of-sample evaluation metrics and save them alongside the model."""
    log.info("errors of %s on unseen loans: %s", path, metrics)
    Files(spark, path).write_json(f"{path}/errors.json", metrics)


def load_metrics(spark: SparkSession, path: str) -> dict | None:
    """Return the metrics written by `save_metrics`, or None if the model has not been evaluated."""
    return Files(spark, path).read_json(f"{path}/errors.json")
