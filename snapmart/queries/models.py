"""Forecasting and modelling queries.

Models and their metrics are saved under `model_dir`, which defaults to a new scratch directory.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.models import early_default, final_arrears
from snapmart.models.model_store import save_metrics
from snapmart.models.repayment_clusters import (
    cluster_patterns,
    build_repayment_patterns,
)
from snapmart.models.vintage_factors import fit_vintage_factors
from snapmart.operators import transitions
from snapmart.operators.curves import bad_rate_by_vintage
from snapmart.parameters import month_starts
from snapmart.queries.book import LoanBook
from snapmart.sources.scratch import materialize, new_scratch_path, write_table

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 1, 1)


def eventual_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of ever reaching 90 days past due, by product and DPD bucket."""
    book = LoanBook(spark, data_dir)
    return transitions.compute_default_probabilities(book.panel(), book.months[-1])


def delinquency_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest portfolio twelve months ahead using observed DPD bucket transitions."""
    book = LoanBook(spark, data_dir)
    return transitions.forecast_buckets(book.panel(), book.months[-1])


def vintage_quality_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age-adjusted vintage quality so that recent and mature vintages can be compared."""
    return fit_vintage_factors(bad_rate_by_vintage(LoanBook(spark, data_dir).panel()))


def early_default_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict bad-label probability three months ahead with a model trained up to January 2024."""
    panel_df = LoanBook(spark, data_dir).panel()
    examples_df = materialize(
        early_default.build_default_examples(panel_df), "default-examples"
    )
    path = model_dir or new_scratch_path(spark, "early-default-model")
    early_default.train(examples_df, TRAINING_CUTOFF, path)
    scored_df = early_default.score(examples_df, path)
    save_metrics(spark, early_default.evaluate(scored_df), path)
    return scored_df


def default_model_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest the early default model, retraining monthly on the labels known at the time."""
    panel_df = LoanBook(spark, data_dir).panel()
    examples_df = materialize(
        early_default.build_default_examples(panel_df), "default-examples"
    )
    scored_df = early_default.backtest(
        examples_df, month_starts("2023-07-01", "2024-09-01")
    )
    losses = sorted(early_default.log_loss_by_date(scored_df).collect())
    metrics = {
        day.isoformat(): {"examples": count, "log_loss": loss}
        for day, count, loss in losses
    }
    save_metrics(spark, metrics, model_dir or new_scratch_path(spark, "backtest"))
    return scored_df


def upcoming_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score default risk for loans in the latest snapshot that will be labelled in three months."""
    book = LoanBook(spark, data_dir)
    panel_df = materialize(book.panel().select(*early_default.PANEL_INPUTS), "panel")
    as_of_date = book.months[-1]
    path = new_scratch_path(spark, "early-default-model")
    early_default.train(
        early_default.build_default_examples(panel_df), as_of_date, path
    )
    return early_default.score(
        early_default.select_loans_to_score(panel_df, as_of_date), path
    )


def final_arrears_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict final arrears as a share of the loan amount, four months ahead."""
    panel_df = LoanBook(spark, data_dir).panel()
    examples_df = materialize(
        final_arrears.build_arrears_examples(panel_df), "arrears-examples"
    )
    path = model_dir or new_scratch_path(spark, "final-arrears-model")
    final_arrears.train(examples_df, TRAINING_CUTOFF, path)
    predictions_df = final_arrears.predict(examples_df, path)
    rmse = final_arrears.root_mean_squared_error(predictions_df)
    save_metrics(spark, {"root_mean_squared_error": rmse}, path)
    return predictions_df


def repayment_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loans into four clusters by arrears history to distinguish loans sharing a label."""
    clustering = cluster_patterns(
        build_repayment_patterns(LoanBook(spark, data_dir).silver())
    )
    path = new_scratch_path(spark, "repayment-groups")
    write_table(clustering.groups, path)
    log.info("wrote each group's mean and size to %s", path)
    return clustering.loans
