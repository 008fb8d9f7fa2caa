"""Equal-width histograms computed from value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.sources.tables import create_dataframe

HISTOGRAM_BINS = 50


def histogram(
    counts_df: DataFrame,
    column: str,
    markers: Sequence[float],
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Bin the finite values of one column of a materialized ``value_counts`` table, including empty bins.

    ``n`` is a bin's row count and ``n_marks`` is the number of markers in it. The last bin includes
    its upper edge. A constant column gets a range of width 1 centered on its value.
    """
    spark = counts_df.sparkSession
    values_df = counts_df.filter(F.col("column_name") == column)
    low, high = values_df.agg(F.min("number_value"), F.max("number_value")).first()
    if low is None:
        return create_dataframe(
            spark,
            [],
            "bin_no int, bin_low double, bin_high double, n bigint, n_marks int",
        )
    if low == high:
        low, high = low - 0.5, high + 0.5

    def assign_bin(value: Column) -> Column:
        return F.least(
            F.floor(F.try_divide(value - low, F.lit(high - low)) * n_bins),
            F.lit(n_bins - 1),
        )

    def get_lower_edge(bin_no: Column) -> Column:
        return low + (high - low) * bin_no / n_bins

    bin_no = F.col("bin_no")
    binned_df = values_df.select(assign_bin(F.col("number_value")).alias("bin_no"), "n")
    all_bins_df = spark.range(n_bins, numPartitions=1).select("id", F.lit(0))
    markers_in_bin = F.filter(
        array_literal(markers, "array<double>"),
        lambda marker: assign_bin(marker) == bin_no,
    )
    return (
        binned_df.union(all_bins_df)
        .groupBy("bin_no")
        .agg(F.sum("n").alias("n"))
        .select(
            bin_no.cast("int"),
            get_lower_edge(bin_no).alias("bin_low"),
            get_lower_edge(bin_no + 1).alias("bin_high"),
            "n",
            F.size(markers_in_bin).alias("n_marks"),
        )
    )
