"""Operations on small Markov chains stored in array columns, one chain per row.

A chain is an `array<array<double>>` where `[i][j]` is the transition weight from state i to j.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapmart.functions.columns import array_sum


def _normalize(weights: Column) -> Column:
    """Scale the weights to sum to 1. An all-zero vector stays zero."""
    total = array_sum(weights)
    return F.transform(
        weights, lambda weight: F.when(weight > 0, weight / total).otherwise(0.0)
    )


def _zero_out_state(weights: Column, state: Column) -> Column:
    return F.transform(
        weights, lambda weight, j: F.when(j == state, 0.0).otherwise(weight)
    )


def _add_scaled(vector: Column, scale: Column, other: Column) -> Column:
    return F.zip_with(vector, other, lambda x, y: x + scale * y)


def transition_matrix(transition_counts: Column) -> Column:
    """Convert transition counts to probabilities. States with no transitions become absorbing."""

    def normalize_row(counts: Column, state: Column) -> Column:
        identity_row = F.transform(counts, lambda _, j: (j == state).cast("double"))
        return F.when(F.array_max(counts) > 0, _normalize(counts)).otherwise(
            identity_row
        )

    return F.transform(transition_counts, normalize_row)


def propagate_distribution(initial: Column, matrix: Column, steps: int) -> Column:
    """Return the state distributions after 1 to `steps` transitions, starting from `initial`."""

    def apply_transition(distribution: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.size(distribution) - 1),
            F.array_repeat(F.lit(0.0), F.size(distribution)),
            lambda acc, state: _add_scaled(acc, distribution[state], matrix[state]),
        )

    distributions = F.aggregate(
        F.array_repeat(F.lit(0), steps),
        F.array(initial),
        lambda acc, _: F.array_append(acc, apply_transition(F.element_at(acc, -1))),
    )
    return F.slice(distributions, 2, steps)


def hitting_probabilities(
    transitions: Column, target: int, intermediate_states: list[int]
) -> Column:
    """Return each state's probability of reaching `target` via `intermediate_states` only.

    Uses state elimination: each intermediate state's incoming weight is redistributed over its
    outgoing transitions, excluding self-loops. This is exact for any number of steps, avoids
    subtraction, and gives exactly 0 where `target` is unreachable, including from closed cycles.
    """

    def eliminate_state(matrix: Column, state: Column) -> Column:
        exit_probs = _normalize(_zero_out_state(matrix[state], state))

        def redistribute(weights: Column) -> Column:
            # An absorbing state keeps its incoming weight, which counts as never reaching `target`.
            redistributed = _add_scaled(
                _zero_out_state(weights, state), weights[state], exit_probs
            )
            return F.when(F.array_max(exit_probs) > 0, redistributed).otherwise(weights)

        return F.transform(matrix, redistribute)

    reduced_matrix = F.aggregate(
        F.lit(intermediate_states), transitions, eliminate_state
    )
    return F.transform(
        reduced_matrix,
        lambda weights, state: F.when(state == target, 1.0).otherwise(
            _normalize(weights)[target]
        ),
    )
