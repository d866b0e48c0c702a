"""Predict the fraction of the loan amount that will be overdue at the final installment.

Uses ridge regression with the normal equation solver, so training takes one pass over the examples.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.columns import clip
from snapmart.models.examples import running_max, lead_by_months, warning_signs
from snapmart.models.model_store import load_model, save_model
from snapmart.parameters import FINAL_INSTALLMENT

LEAD_MONTHS = 4


def _share_of_loan(amount: Column) -> Column:
    return clip(F.try_divide(amount, "loan_amt"), 0.0, 1.0)


def _predictors() -> list[Column]:
    """Return arrears, balance and installment features, plus delinquency interaction terms."""
    installment_share = _share_of_loan(running_max("due_amt"))
    return [
        _share_of_loan(F.col("overdue_amt")),
        _share_of_loan(running_max("overdue_amt")),
        _share_of_loan(F.col("balance")),
        installment_share,
        F.when(F.col("overdue_amt") > 0, _share_of_loan(F.col("balance"))).otherwise(
            0.0
        ),
        *[
            F.when(flag, installment_share).otherwise(0.0)
            for flag in warning_signs().values()
        ],
    ]


def build_arrears_examples(
    panel: DataFrame, final_mob: int = FINAL_INSTALLMENT, lead_months: int = LEAD_MONTHS
) -> DataFrame:
    """Build examples `lead_months` before the final installment, with target `actual_share`."""
    return (
        panel.select(
            "loan_id",
            F.col("snapshot_date").alias("score_date"),
            F.add_months("snapshot_date", lead_months).alias("outcome_date"),
            F.array(_predictors()).alias("predictors"),
            lead_by_months(F.col("overdue_amt"), lead_months, final_mob).alias(
                "final_overdue"
            ),
            "loan_amt",
        )
        .filter(F.col("final_overdue").isNotNull() & (F.col("loan_amt") > 0))
        .withColumn("actual_share", _share_of_loan(F.col("final_overdue")))
        .drop("final_overdue", "loan_amt")
    )


def train(examples: DataFrame, cutoff: date, path: str) -> None:
    """Fit on examples whose outcome is available at `cutoff`, and save the model under `path`."""
    observed_df = examples.filter(F.col("outcome_date") <= F.lit(cutoff))
    # Add a synthetic repaid loan (zero features and arrears) so the fit is defined on empty input.
    repaid_df = examples.sparkSession.range(0, 1, 1, 1).select(
        F.array_repeat(F.lit(0.0), len(_predictors())), F.lit(0.0)
    )
    train_df = observed_df.select("predictors", "actual_share").union(repaid_df)
    model = LinearRegression(
        labelCol="actual_share", solver="normal", regParam=0.001
    ).fit(train_df.withColumn("features", array_to_vector("predictors")))
    save_model(
        examples.sparkSession, model, {"training_cutoff": cutoff.isoformat()}, path
    )


def predict(examples: DataFrame, path: str) -> DataFrame:
    """Compute `predicted_share` for examples on or after the saved model's training cutoff."""
    model, metadata = load_model(examples.sparkSession, LinearRegressionModel, path)
    scoring_df = examples.filter(
        F.col("score_date") >= date.fromisoformat(metadata["training_cutoff"])
    )
    return model.transform(
        scoring_df.withColumn("features", array_to_vector("predictors"))
    ).select(
        "loan_id",
        "score_date",
        "actual_share",
        clip(F.col("prediction"), 0.0, 1.0).alias("predicted_share"),
    )


def root_mean_squared_error(predictions: DataFrame) -> float | None:
    """Return the RMSE of the output of `predict`, or None if it is empty."""
    error = F.col("predicted_share") - F.col("actual_share")
    return predictions.agg(F.sqrt(F.avg(error * error))).first()[0]
