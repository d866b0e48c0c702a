"""Roll rates and Markov chain forecasts of loan transitions between delinquency buckets.

Spark aggregates the panel into one 7x7 transition count matrix per product. Each matrix is then
solved within its own row, so any number of products can be processed in parallel.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions import markov
from snapmart.functions.columns import array_sum
from snapmart.functions.delinquency import BUCKETS, bucket
from snapmart.operators.panel import next_month_values

STATES = (*BUCKETS, "gone")
DEFAULTED_BUCKET = "90+"
_PENDING_STATE = "not moved yet"


def _build_transitions(panel_df: DataFrame, last_date: date) -> DataFrame:
    """Return each loan-month up to `last_date` with its `from_bucket` and `to_bucket`."""
    to_bucket = (
        F.when(F.col("snapshot_date") == F.lit(last_date), _PENDING_STATE)
        .when(F.col("after").isNull(), "gone")
        .otherwise(bucket(F.col("after.dpd")))
    )
    return (
        panel_df.filter(F.col("snapshot_date") <= F.lit(last_date))
        .withColumn("after", next_month_values("dpd"))
        .withColumns({"from_bucket": bucket(F.col("dpd")), "to_bucket": to_bucket})
    )


def compute_roll_rates(panel_df: DataFrame, last_date: date) -> DataFrame:
    """Compute, per snapshot and bucket, the share of loans in each bucket or `gone` a month later.

    `last_date` is the latest snapshot, which is excluded because it has no transitions yet.
    """
    from_bucket_window = Window.partitionBy("snapshot_date", "from_bucket")
    return (
        _build_transitions(panel_df, last_date)
        .filter(F.col("snapshot_date") < F.lit(last_date))
        .groupBy("snapshot_date", "from_bucket", "to_bucket")
        .agg(F.count("*").alias("loan_count"), F.sum("balance").alias("balance_sum"))
        .withColumn(
            "roll_rate",
            F.col("loan_count") / F.sum("loan_count").over(from_bucket_window),
        )
    )


def _build_markov_chains(panel_df: DataFrame, last_date: date) -> DataFrame:
    """Build each product's transition counts and current state distribution.

    `moves` counts transitions between `STATES` over all dates, and `book` counts the loans in each
    state on `last_date`.
    """
    states = F.lit(list(STATES))

    def get_count(from_state: Column, to_state: Column) -> Column:
        return F.coalesce(
            F.try_element_at("counts", F.array(from_state, to_state)), F.lit(0.0)
        )

    count_entry = F.struct(
        F.array("from_bucket", "to_bucket"), F.col("count").cast("double")
    )
    transition_counts = F.transform(
        states,
        lambda from_state: F.transform(
            states, lambda to_state: get_count(from_state, to_state)
        ),
    )
    current_counts = F.transform(
        states, lambda state: get_count(state, F.lit(_PENDING_STATE))
    )
    return (
        _build_transitions(panel_df, last_date)
        .groupBy("product", "from_bucket", "to_bucket")
        .count()
        .groupBy("product")
        .agg(F.map_from_entries(F.collect_list(count_entry)).alias("counts"))
        .select(
            "product", transition_counts.alias("moves"), current_counts.alias("book")
        )
    )


def compute_default_probabilities(panel_df: DataFrame, last_date: date) -> DataFrame:
    """Compute the probability of reaching 90 DPD before leaving the book, by product and bucket."""
    transient_states = [
        index for index, state in enumerate(BUCKETS) if state != DEFAULTED_BUCKET
    ]
    probabilities = markov.hitting_probabilities(
        F.col("moves"), STATES.index(DEFAULTED_BUCKET), transient_states
    )
    state = F.col("state")
    transition_count = array_sum(F.col("moves")[state])
    return (
        _build_markov_chains(panel_df, last_date)
        .select(
            "product",
            "moves",
            F.posexplode(probabilities).alias("state", "probability"),
        )
        .select(
            "product",
            F.lit(list(STATES))[state].alias("bucket"),
            transition_count.cast("long").alias("move_count"),
            "probability",
        )
        .filter(F.col("move_count") > 0)
    )


def forecast_buckets(
    panel_df: DataFrame, last_date: date, months: int = 12
) -> DataFrame:
    """Forecast expected monthly loan counts per product and bucket, assuming no new loans."""
    distributions = markov.propagate_distribution(
        F.col("book"), F.col("matrix"), months
    )
    return (
        _build_markov_chains(panel_df, last_date)
        .filter(F.array_max("book") > 0)
        .withColumn("matrix", markov.transition_matrix(F.col("moves")))
        .select("product", F.posexplode(distributions).alias("step", "expected"))
        .select(
            "product", "step", F.posexplode("expected").alias("state", "expected_loans")
        )
        .select(
            "product",
            (F.col("step") + 1).alias("horizon"),
            F.lit(list(STATES))[F.col("state")].alias("bucket"),
            "expected_loans",
        )
    )
