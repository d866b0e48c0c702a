"""Data quality checks for individual silver rows and for each loan's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import join_true_names, with_pushdown_barrier
from snapmart.functions.months import month_index
from snapmart.operators.panel import loan_history_window, previous_month_values
from snapmart.operators.skew import join_bypassing_null_keys
from snapmart.parameters import STANDARD_LABEL
from snapmart.schema import LOAN_MONTH_KEY


def _rule_failure_conditions() -> dict[str, Column]:
    """Map each rule name to the condition under which a row fails it."""
    mob = F.col("mob")
    start_date = F.col("loan_start_date")
    return {
        "missing_id": F.col("loan_id").isNull() | F.col("Customer_ID").isNull(),
        "missing_start": start_date.isNull(),
        "mob_off_calendar": mob
        != month_index("snapshot_date") - month_index(start_date),
        "past_tenure": mob > F.col("tenure"),
        "negative_amount": F.least("loan_amt", "due_amt", "paid_amt", "balance") < 0,
        "overdue_above_balance": F.col("overdue_amt") > F.col("balance"),
        "undefined_dpd": F.col("dpd").isNull(),
        "repeated_key": F.col("key_rows").isNotNull(),
    }


def find_duplicate_keys(silver_df: DataFrame) -> DataFrame:
    """Find duplicate (loan, snapshot) keys, with their row count as `key_rows`."""
    return (
        silver_df.filter(F.col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH_KEY)
        .agg(F.count("*").alias("key_rows"))
        .filter(F.col("key_rows") > 1)
    )


def find_rule_violations(
    silver_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Find silver rows that violate a rule, with their `failed_rules`; see `find_duplicate_keys`."""
    return (
        join_bypassing_null_keys(silver_df, duplicate_keys_df, LOAN_MONTH_KEY, "left")
        .withColumn(
            "failed_rules",
            with_pushdown_barrier(join_true_names(_rule_failure_conditions())),
        )
        .filter(F.col("failed_rules") != "")
        .withColumn("failed_rules", F.split("failed_rules", ","))
        .drop("key_rows")
    )


def summarize_rule_violations(
    silver_df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    """Count checked and failed rows per snapshot and rule."""
    failure_counts_df = (
        violations_df.select(
            "snapshot_date", F.explode("failed_rules").alias("rule_name")
        )
        .groupBy("snapshot_date", "rule_name")
        .agg(F.count("*").alias("failed_count"))
    )
    return (
        silver_df.groupBy("snapshot_date")
        .agg(F.count("*").alias("row_count"))
        .withColumn("rule_name", F.explode(F.lit(list(_rule_failure_conditions()))))
        .join(failure_counts_df, ["snapshot_date", "rule_name"], "left")
        .fillna({"failed_count": 0})
    )


def find_history_gaps(
    panel_df: DataFrame, label_mob: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Find runs of missing months within a loan's history and flag those spanning the label month."""
    return (
        panel_df.withColumns(
            {
                "previous_date": F.lag("snapshot_date").over(loan_history_window()),
                "previous_mob": F.lag("mob").over(loan_history_window()),
            }
        )
        .select(
            "loan_id",
            F.add_months("previous_date", 1).alias("gap_start"),
            F.add_months("snapshot_date", -1).alias("gap_end"),
            (month_index("snapshot_date") - month_index("previous_date") - 1).alias(
                "months_missing"
            ),
            ((F.col("previous_mob") < label_mob) & (F.col("mob") > label_mob)).alias(
                "hides_label"
            ),
        )
        .filter(F.col("months_missing") > 0)
    )


def find_terms_changes(panel_df: DataFrame) -> DataFrame:
    """Find changes to a loan's borrower, start date, tenure or product from the last known value.

    Unknown values, including a zero-filled tenure, are skipped and do not count as changes.
    """
    terms = {
        "customer_id": F.col("Customer_ID"),
        "loan_start_date": F.col("loan_start_date"),
        "tenure": F.when(F.col("tenure") != 0, F.col("tenure")),
        "product": F.col("product"),
    }
    preceding_window = loan_history_window().rowsBetween(Window.unboundedPreceding, -1)

    def detect_change(name: str, value: Column) -> Column:
        old_value = F.last(value, ignorenulls=True).over(preceding_window)
        previous_date = F.max(F.when(value.isNotNull(), F.col("snapshot_date"))).over(
            preceding_window
        )
        change_record = F.struct(
            F.lit(name).alias("field_name"),
            "snapshot_date",
            previous_date.alias("previous_date"),
            old_value.cast("string").alias("old_value"),
            value.cast("string").alias("new_value"),
        )
        return F.when(value != old_value, change_record)

    changes = F.array(*[detect_change(name, value) for name, value in terms.items()])
    return (
        panel_df.select("loan_id", changes.alias("changes"))
        .select("loan_id", F.inline("changes"))
        .filter(F.col("field_name").isNotNull())
    )


def find_unreconciled_months(panel_df: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Find months whose arrears or balance do not reconcile with the previous month and payments."""
    amount_columns = ("due_amt", "paid_amt", "overdue_amt", "balance")
    due, paid, overdue, balance = map(F.col, amount_columns)
    return (
        panel_df.withColumns(
            {name: F.col(name).cast("double") for name in amount_columns}
        )
        .withColumn("before", previous_month_values("overdue_amt", "balance"))
        .select(
            *LOAN_MONTH_KEY,
            (overdue - (F.col("before.overdue_amt") + due - paid)).alias("overdue_gap"),
            (balance - (F.col("before.balance") - paid)).alias("balance_gap"),
        )
        .filter((F.abs("overdue_gap") > tolerance) | (F.abs("balance_gap") > tolerance))
    )
