"""Exact quantiles from value counts.

For ``q`` bands, cut point ``i`` is the value at rank ``ceil(i * N / q)``. ``running_totals`` counts
the rows below each distinct value, and integer arithmetic determines which cut points fall on it.
Values are never collected into a list, so groups can be arbitrarily large.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import lookup_column_setting
from fareband.operators.counts import count_by
from fareband.operators.ordering import running_totals
from fareband.operators.sizing import Measured, materialize


def count_cuts_at_or_below(n_bands: Column | int, weight: str = "n") -> Column:
    """Count the cut points at or below each row's value, including duplicate cut points."""
    return _count_cuts_at_rank(
        F.col(f"{weight}_before") + F.col(weight), n_bands, weight
    )


def cut_numbers_at_value(n_bands: Column | int, weight: str = "n") -> Column:
    """Return the one-based indices of the cut points equal to each row's value, or null if there are none."""
    first_cut = _count_cuts_at_rank(F.col(f"{weight}_before"), n_bands, weight) + 1
    last_cut = count_cuts_at_or_below(n_bands, weight)
    return F.when(first_cut <= last_cut, F.sequence(first_cut, last_cut))


def column_quantiles(
    counts: Measured, n_bands: Mapping[str, int]
) -> dict[str, list[float]]:
    """Return sorted quantiles for the given columns of a ``value_counts`` table, or ``[]`` for an empty column."""
    numeric_counts = counts.frame.filter(F.col("column_name").isin(*n_bands))
    ranked = running_totals(
        counts.narrowed(numeric_counts), ["column_name"], ["number_value"]
    )
    cuts = ranked.select(
        "column_name",
        F.explode(cut_numbers_at_value(lookup_column_setting(n_bands))),
        "number_value",
    )

    quantiles = {column: [] for column in n_bands}
    for column, _, value in sorted(cuts.collect()):
        quantiles[column].append(value)
    return quantiles


def value_ranges(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the row count ``n`` and the min, median and max of a non-null column for each group."""
    ranked = running_totals(materialize(count_by(df, *keys, column)), keys, [column])
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.min(column).alias(f"min_{column}"),
        F.max(F.when(cut_numbers_at_value(2).isNotNull(), F.col(column))).alias(
            f"median_{column}"
        ),
        F.max(column).alias(f"max_{column}"),
    )


def _count_cuts_at_rank(rank: Column, n_bands: Column | int, weight: str) -> Column:
    group_size = F.greatest(F.col(f"{weight}_total"), F.lit(1))
    return F.least(
        F.call_function("div", rank * n_bands, group_size), F.lit(n_bands) - 1
    ).cast("int")
