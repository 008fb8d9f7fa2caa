"""Measures of association between columns: Pearson correlation and Cramer's V."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareband.functions.values import array_literal, total
from fareband.operators.counts import count_by
from fareband.operators.lookups import join_lookup
from fareband.operators.sizing import materialize

# Wide enough for the product of two row counts, so that differences of such products are exact.
EXACT_DECIMAL_TYPE = "decimal(38, 0)"

_CORRELATION_EPSILON = 1e-9


def pearson(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Return the Pearson correlation: null if either variance is 0, and 0 if within rounding error of 0."""
    r = F.try_divide(
        covariance.cast("double"),
        F.sqrt(variance_a.cast("double") * variance_b.cast("double")),
    )
    return F.when(F.abs(r) < _CORRELATION_EPSILON, 0.0).otherwise(r)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``r`` and ``n_rows`` for every ordered pair of non-null numeric columns in one pass."""
    # Sorting each pair makes the matrix exactly symmetric, and Spark computes identical aggregates only once.
    covariances = F.array(
        *(F.array(*(F.covar_pop(*sorted((x, y))) for y in columns)) for x in columns)
    )
    names = array_literal(columns, "array<string>")
    matrix = F.col("covariances")
    a = F.col("a")
    b = F.col("b")
    r = F.when(a == b, 1.0).otherwise(pearson(matrix[a][b], matrix[a][a], matrix[b][b]))
    return (
        df.agg(F.count("*").alias("n_rows"), covariances.alias("covariances"))
        .select("*", F.posexplode(names).alias("a", "column_a"))
        .select("*", F.posexplode(names).alias("b", "column_b"))
        .select("column_a", "column_b", "n_rows", r.alias("r"))
    )


def chi_square_association(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute ``chi_square``, ``dof`` and ``cramers_v`` against the target for each ``column_name``.

    Only non-empty cells of the contingency table are built. An empty cell contributes just its expected
    count, so together they contribute the total minus the expected counts of the non-empty cells.
    """
    unpivoted_df = df.unpivot([target], list(columns), "column_name", "code")
    cells = materialize(count_by(unpivoted_df, "column_name", "code", target))
    first_column_df = cells.frame.filter(F.col("column_name") == columns[0])
    n_rows = F.lit(first_column_df.agg(total("n")).first()[0]).cast(EXACT_DECIMAL_TYPE)
    target_totals_df = first_column_df.groupBy(target).agg(
        F.sum("n").alias("target_rows")
    )

    # A code has at most one cell per target value. Expected counts are scaled by n_rows to keep them integers.
    code_total = F.sum("n").over(Window.partitionBy("column_name", "code"))
    expected = F.col("expected")
    residual = (F.col("n") * n_rows - expected).cast("double")
    empty_cells_term = (n_rows * n_rows - F.sum(expected)).cast("double")
    stats_df = (
        join_lookup(cells.frame, cells.narrowed(target_totals_df), [target])
        .withColumn(
            "expected", code_total.cast(EXACT_DECIMAL_TYPE) * F.col("target_rows")
        )
        .groupBy("column_name")
        .agg(
            F.try_divide(
                F.sum(residual * residual / expected) + empty_cells_term, n_rows
            ).alias("chi_square"),
            (F.count_distinct("code") - 1).alias("free_codes"),
            (F.count_distinct(target) - 1).alias("free_targets"),
        )
    )
    max_chi_square = n_rows * F.least("free_codes", "free_targets")
    return stats_df.select(
        "column_name",
        "chi_square",
        (F.col("free_codes") * F.col("free_targets")).alias("dof"),
        F.sqrt(F.try_divide("chi_square", max_chi_square)).alias("cramers_v"),
    )
