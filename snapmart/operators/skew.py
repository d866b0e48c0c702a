"""Skew handling: join group aggregates back to their rows without sending a hot key to one task.

A window partitioned by borrower, or a plain join on the borrower, sends all rows of an umbrella
account to one task. Use a salted join instead:

    df = add_salt(df, "loan_id")
    totals_df = df.groupBy("Customer_ID").agg(F.sum("balance"), collect_salts())
    salted_join(df, totals_df, ["Customer_ID"])

Each salt is a single bit, so `bit_or` combines a group's salts into one bitmask in the same
aggregation as its totals. The totals are then replicated once per salt in use: a large group is
spread over 64 join keys, and a single-row group is not replicated at all. Both sides of the join
are plain shuffles, so adaptive query execution can split any partition that is still skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20

_BYTES_PER_HASHED_ROW = 32
_SALT = "_salt"
_ALL_SALTS = "array(" + ", ".join(f"shiftleft(1L, {bit})" for bit in range(64)) + ")"


def add_salt(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Salt each row by a hash of `hash_columns`, which is deterministic across task retries."""
    bit_index = F.pmod(F.xxhash64(*hash_columns), F.lit(64)).cast("int")
    return df.withColumn(
        _SALT, F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    )


def collect_salts() -> Column:
    """Aggregate a group's salts into a bitmask. Can be reapplied to merge groups."""
    return F.bit_or(_SALT).alias(_SALT)


def salted_join(
    salted_df: DataFrame,
    totals_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `salted_df` to `totals_df`, which has one row per key and a `collect_salts()` column."""
    salt_mask = F.col(_SALT)
    decoded_salts = F.filter(
        F.expr(_ALL_SALTS), lambda salt: salt.bitwiseAND(salt_mask) != 0
    )
    salts = F.when(F.bit_count(salt_mask) == 1, F.array(salt_mask)).otherwise(
        decoded_salts
    )
    replicated_df = totals_df.withColumn(_SALT, F.explode(salts))
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def join_bypassing_null_keys(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a `left` or `left_anti` join, passing through rows whose first join key is null.

    Null keys never match, and shuffling them would skew the join towards a few tasks.
    """
    has_null_key = F.col(join_keys[0]).isNull()
    joined_df = left_df.filter(~has_null_key).join(right_df, list(join_keys), how)
    return left_df.filter(has_null_key).unionByName(joined_df, allowMissingColumns=True)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is at most `max_bytes`.

    A larger table is returned unchanged for a shuffle join. The data is scanned only if the row
    count, which comes from Parquet metadata, does not already rule out a broadcast.
    """
    overhead_bytes = df.count() * _BYTES_PER_HASHED_ROW
    if overhead_bytes > max_bytes:
        return df
    data_bytes = (
        df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )
    return F.broadcast(df) if overhead_bytes + data_bytes <= max_bytes else df
