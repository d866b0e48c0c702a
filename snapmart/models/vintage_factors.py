"""Decompose bad rates into vintage and loan age effects.

The bad rate of a vintage at a month on book is modelled as `vintage_factor * mob_rate`. Iterative
proportional fitting matches the observed number of bad loans for every vintage and every month on
book, which makes recent vintages comparable with mature ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.columns import array_literal
from snapmart.parameters import FINAL_INSTALLMENT
from snapmart.sources.scratch import materialize

# Relative convergence tolerance for the bad count at each month on book. Some patterns of empty
# cells have no finite exact solution, so a much tighter tolerance would converge very slowly.
_TOLERANCE = 2e-4


def _fit_mob_rates(loan_months: np.ndarray, bad_counts: np.ndarray) -> np.ndarray:
    """Fit a rate per month on book (column), scaled so vintage (row) factors have weighted mean 1."""

    def safe_divide(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.divide(
            observed, expected, out=np.zeros_like(observed), where=observed > 0
        )

    bad_by_vintage = bad_counts.sum(axis=1)
    bad_by_mob = bad_counts.sum(axis=0)
    if not bad_by_mob.any():
        return bad_by_mob
    rates = safe_divide(bad_by_mob, loan_months.sum(axis=0))
    while True:
        factors = safe_divide(bad_by_vintage, loan_months @ rates)
        exposure = factors @ loan_months
        if np.all(np.abs(exposure * rates - bad_by_mob) <= _TOLERANCE * bad_by_mob):
            return rates * exposure.sum() / loan_months.sum()
        rates = safe_divide(bad_by_mob, exposure)


def fit_vintage_factors(
    curves: DataFrame, last_mob: int = FINAL_INSTALLMENT
) -> DataFrame:
    """Fit both factors and the bad counts to `bad_rate_by_vintage` rows for months 1 to `last_mob`.

    Spark aggregates the portfolio to counts by vintage and month on book. Only this table, whose
    size is bounded by the date range, is collected and fitted on the driver.
    """
    counts_df = materialize(
        curves.filter(F.col("mob").between(1, last_mob)).select(
            "vintage", "mob", "loan_months", "bad_count"
        ),
        "vintage-cells",
    )
    rows = counts_df.collect()
    vintage_index = {
        vintage: i for i, vintage in enumerate(sorted({row.vintage for row in rows}))
    }
    loan_months, bad_counts = np.zeros((2, len(vintage_index), last_mob))
    for row in rows:
        position = vintage_index[row.vintage], row.mob - 1
        loan_months[position], bad_counts[position] = row.loan_months, row.bad_count
    rates = array_literal(
        _fit_mob_rates(loan_months, bad_counts).tolist(), "array<double>"
    )

    window = Window.partitionBy("vintage")
    rate = F.element_at(rates, F.col("mob"))
    expected_bad = F.col("loan_months") * rate
    factor = F.try_divide(
        F.sum("bad_count").over(window), F.sum(expected_bad).over(window)
    )
    return counts_df.withColumns(
        {"vintage_factor": F.coalesce(factor, F.lit(0.0)), "mob_rate": rate}
    ).withColumn("fitted_bad", expected_bad * F.col("vintage_factor"))
