"""Lookup joins for large DataFrames with potentially skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.operators.sizing import Measured

SALT_BUCKETS = 16


def join_lookup(df: DataFrame, lookup: Measured, join_keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table with unique keys. Unmatched rows get nulls in the added columns.

    A small lookup table is broadcast to avoid a shuffle. A large one is joined on a salted key, which
    spreads a hot key over ``SALT_BUCKETS`` partitions; adaptive query execution splits those further.
    """
    if lookup.is_small:
        return df.join(F.broadcast(lookup.frame), list(join_keys), "left")
    # Salting by partition id spreads even identical rows, and is stable across task retries.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
    replicated_df = lookup.frame.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, "_salt"], "left"
    ).drop("_salt")


def filter_by_keys(
    df: DataFrame, keys: Measured, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Filter rows with a semi or anti join against ``keys``, broadcasting a small key table to avoid a shuffle."""
    return df.join(
        F.broadcast(keys.frame) if keys.is_small else keys.frame.hint("merge"),
        keys.frame.columns,
        how,
    )
