"""Predict a loan's default label several months before it is observed.

The model is a scorecard: a logistic regression on delinquency indicators and product risk, the
product's log odds of a bad label relative to the portfolio (weight of evidence). Product risks are
estimated during training and saved in a lookup table alongside the model, so any number of products
is supported. All features are discrete, so examples are aggregated into weighted rows in one pass
and the optimiser iterates over the aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.concurrency import run_concurrently
from snapmart.functions.columns import array_sum, clip, array_literal
from snapmart.functions.delinquency import bad_flag
from snapmart.functions.months import date_array
from snapmart.models.examples import lead_by_months, warning_signs
from snapmart.models.model_store import load_model, save_model
from snapmart.parameters import STANDARD_LABEL, LabelDefinition
from snapmart.schema import LOAN_MONTH_KEY
from snapmart.sources.scratch import materialize, write_table

LEAD_MONTHS = 3
PANEL_INPUTS = (
    *LOAN_MONTH_KEY,
    "product",
    "mob",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "installments_missed",
    "dpd",
)

# Pseudocount of average loans per product, which shrinks rare products toward the portfolio mean.
_PRIOR_LOAN_COUNT = 20
_MIN_PROBABILITY = 1e-6


def _risk_indicators(label_date: Column) -> list[Column]:
    # On 1 March, one missed installment is under 30 days past due. This calendar effect is known
    # at scoring time.
    return [
        *warning_signs().values(),
        (F.month(label_date) == 3) & (F.col("overdue_amt") <= 0),
    ]


def _predictors(lead_months: int) -> list[Column]:
    """Return the loan-month key, label date and feature columns."""
    label_date = F.add_months("snapshot_date", lead_months)
    return [
        F.col("loan_id"),
        F.col("snapshot_date").alias("score_date"),
        label_date.alias("label_date"),
        F.array(_risk_indicators(label_date)).alias("signs"),
        F.coalesce("product", F.lit("")).alias("product"),
    ]


def build_default_examples(
    panel: DataFrame,
    definition: LabelDefinition = STANDARD_LABEL,
    lead_months: int = LEAD_MONTHS,
) -> DataFrame:
    """Build examples with features as of `score_date` and the label `lead_months` later."""
    label = lead_by_months(bad_flag(definition.dpd), lead_months, definition.mob).alias(
        "label"
    )
    return panel.select(*_predictors(lead_months), label).filter(
        F.col("label").isNotNull()
    )


def select_loans_to_score(
    panel: DataFrame,
    score_date: date,
    definition: LabelDefinition = STANDARD_LABEL,
    lead_months: int = LEAD_MONTHS,
) -> DataFrame:
    """Return features for loans whose label will be observed `lead_months` after `score_date`."""
    is_scoring_mob = F.col("mob") == definition.mob - lead_months
    return (
        panel.select(*_predictors(lead_months), "mob")
        .filter(is_scoring_mob & (F.col("score_date") == F.lit(score_date)))
        .drop("mob")
    )


def _aggregate_examples(examples: DataFrame) -> DataFrame:
    """Count examples by label date, label and features, and materialize the result."""
    return materialize(
        examples.groupBy("label_date", "label", "signs", "product").count(), "cells"
    )


def _estimate_product_risks(
    counts_df: DataFrame, totals: Mapping[date, tuple[int, int]]
) -> DataFrame:
    """Estimate each product's `risk` from the labels available at each cutoff.

    `totals` is the output of `_count_labels_by_cutoff`.
    """
    base_rates = [
        {"cutoff": cutoff.isoformat(), "average": (bad_count + 0.5) / (count + 1)}
        for cutoff, (count, bad_count) in totals.items()
    ]
    base_rate = F.col("average")
    count = F.col("count")
    smoothed_bad = F.sum(count * F.col("label")) / base_rate + _PRIOR_LOAN_COUNT
    smoothed_good = (
        F.sum(count * (1 - F.col("label"))) / (1 - base_rate) + _PRIOR_LOAN_COUNT
    )
    return (
        counts_df.select(
            "*",
            F.inline(
                array_literal(base_rates, "array<struct<cutoff date, average double>>")
            ),
        )
        .filter(F.col("label_date") <= F.col("cutoff"))
        .groupBy("cutoff", "product", "average")
        .agg(F.log(smoothed_bad / smoothed_good).alias("risk"))
        .drop("average")
    )


def _with_features(df: DataFrame, risks: DataFrame, cutoff: Column) -> DataFrame:
    """Add the feature array `x`. Products unseen as of `cutoff` default to average risk (0)."""
    risk = F.coalesce("risk", F.lit(0.0))
    return (
        df.withColumn("cutoff", cutoff)
        .join(risks, ["cutoff", "product"], "left")
        .withColumn("x", F.array_append(F.col("signs").cast("array<double>"), risk))
    )


def _fit(
    counts_df: DataFrame, risks: DataFrame, cutoff: date, example_count: int
) -> LogisticRegressionModel:
    """Fit on the labels available at `cutoff`, with a standard normal prior on every coefficient.

    One synthetic row per class, with all-zero features and weight 0.5, keeps the fit well-defined
    on single-class data.
    """
    num_features = len(_risk_indicators(F.col("label_date"))) + 1
    prior_df = counts_df.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").alias("label"), F.array_repeat(F.lit(0.0), num_features), F.lit(0.5)
    )
    observed_df = _with_features(
        counts_df.filter(F.col("label_date") <= F.lit(cutoff)), risks, F.lit(cutoff)
    )
    train_df = (
        observed_df.select("label", "x", "count")
        .union(prior_df)
        .groupBy("label", "x")
        .agg(F.sum("count").alias("count"))
        .withColumn("features", array_to_vector("x"))
    )
    return LogisticRegression(
        weightCol="count",
        regParam=1 / (example_count + 1),
        standardization=False,
        tol=1e-5,
    ).fit(train_df)


def _count_labels_by_cutoff(
    counts_df: DataFrame, cutoffs: Sequence[date]
) -> dict[date, tuple[int, int]]:
    """Return the (total, bad) counts of examples whose label is available at each cutoff."""
    monthly_counts = (
        counts_df.groupBy("label_date")
        .agg(F.sum("count"), F.sum(F.col("count") * F.col("label")))
        .collect()
    )
    return {
        cutoff: (
            sum(
                count for label_date, count, _ in monthly_counts if label_date <= cutoff
            ),
            sum(
                bad_count
                for label_date, _, bad_count in monthly_counts
                if label_date <= cutoff
            ),
        )
        for cutoff in cutoffs
    }


def _clip_probability(probability: Column) -> Column:
    return clip(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias(
        "probability"
    )


def train(
    examples: DataFrame,
    cutoff: date,
    path: str,
    definition: LabelDefinition = STANDARD_LABEL,
) -> None:
    """Fit on examples whose label is available at `cutoff`, and save the model under `path`."""
    counts_df = _aggregate_examples(
        examples.filter(F.col("label_date") <= F.lit(cutoff))
    )
    totals = _count_labels_by_cutoff(counts_df, [cutoff])
    count, bad_count = totals[cutoff]
    risks = write_table(
        _estimate_product_risks(counts_df, totals), f"{path}/product_risks"
    )
    metadata = {
        "label_def": definition.name,
        "training_cutoff": cutoff.isoformat(),
        "examples": count,
        "bad_examples": bad_count,
    }
    save_model(
        examples.sparkSession, _fit(counts_df, risks, cutoff, count), metadata, path
    )


def score(loans: DataFrame, path: str) -> DataFrame:
    """Predict the `probability` of a bad label for loan months on or after the model's cutoff.

    `loans` comes from `build_default_examples` for evaluation, or from `select_loans_to_score`
    for inference.
    """
    model, metadata = load_model(loans.sparkSession, LogisticRegressionModel, path)
    cutoff = F.lit(date.fromisoformat(metadata["training_cutoff"]))
    risks = loans.sparkSession.read.parquet(f"{path}/product_risks")
    scoring_df = _with_features(
        loans.filter(F.col("score_date") >= cutoff), risks, cutoff
    )
    output_columns = loans.drop("label_date", "signs", "product").columns
    predictions = model.transform(
        scoring_df.withColumn("features", array_to_vector("x"))
    )
    return predictions.select(
        *output_columns, _clip_probability(vector_to_array("probability")[1])
    )


def backtest(examples: DataFrame, score_dates: Sequence[date]) -> DataFrame:
    """Score each date's examples with a model fitted only on the labels available at that date.

    The examples are scanned twice regardless of the number of dates: once to build the aggregates
    shared by all models, and once to score. Dates whose training data lacks either class score 0.5.
    """
    counts_df = _aggregate_examples(examples)
    totals = _count_labels_by_cutoff(counts_df, score_dates)
    risks = materialize(_estimate_product_risks(counts_df, totals), "product-risks")

    def fit_weights(cutoff: date) -> list[float]:
        count, bad_count = totals[cutoff]
        if bad_count in (0, count):
            return []
        model = _fit(counts_df, risks, cutoff, count)
        return [model.intercept, *model.coefficients.toArray().tolist()]

    fitted_weights = run_concurrently(examples.sparkSession, fit_weights, score_dates)
    model_no = F.col("model_no")
    all_weights = array_literal(fitted_weights, "array<array<double>>")
    terms = F.zip_with(
        all_weights[model_no], F.array_prepend("x", 1.0), lambda w, x: w * x
    )
    margin = F.coalesce(array_sum(terms), F.lit(0.0))
    train_counts = F.lit([totals[cutoff][0] for cutoff in score_dates]).cast(
        "array<long>"
    )
    position = F.array_position(date_array(score_dates), F.col("score_date"))
    return (
        _with_features(examples, risks, F.col("score_date"))
        .withColumn("model_no", position.cast("int") - 1)
        .filter(model_no >= 0)
        .select(
            "loan_id",
            "score_date",
            "label",
            train_counts[model_no].alias("train_count"),
            _clip_probability(1 / (1 + F.exp(-margin))),
        )
    )


def log_loss() -> Column:
    """Return an aggregate expression for the mean log loss of `probability` against `label`."""
    probability = F.col("probability")
    return F.avg(
        -F.log(F.when(F.col("label") == 1, probability).otherwise(1 - probability))
    )


def log_loss_by_date(predictions: DataFrame) -> DataFrame:
    """Compute the number of `examples` and the `log_loss` for each score date."""
    return predictions.groupBy("score_date").agg(
        F.count("*").alias("examples"), log_loss().alias("log_loss")
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute `log_loss` and the exact ROC `auc`. Undefined metrics are None."""
    score_stats = predictions.groupBy("probability").agg(
        F.count("*").alias("examples"),
        F.sum("label").alias("bads"),
        log_loss().alias("loss"),
    )
    bad_count = F.col("bads").cast("double")
    good_count = F.col("examples") - bad_count
    # The unpartitioned window sorts only one row per distinct score, and a scorecard has at most
    # one score per feature combination.
    cumulative_good = (
        F.sum(good_count).over(Window.orderBy("probability")) - good_count / 2
    )
    metrics = score_stats.withColumn("pairs_in_order", bad_count * cumulative_good).agg(
        F.try_divide(F.sum(F.col("loss") * F.col("examples")), F.sum("examples")).alias(
            "log_loss"
        ),
        F.try_divide(
            F.sum("pairs_in_order"), F.sum(bad_count) * F.sum(good_count)
        ).alias("auc"),
    )
    return metrics.first().asDict()
