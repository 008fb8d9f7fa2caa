"""Ordinary least squares on one-hot features: an intercept plus one coefficient per slot.

Fitting needs only the slot co-occurrence counts and the target sum for each slot. One scan
computes both, and their size scales with the number of category codes rather than rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.models.slots import SlotLayout
from fareband.operators.sizing import collect_parameters

_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class AdditiveModel:
    """Linear regression with per-slot coefficients in ``amounts``. Without training rows, ``constant`` and predictions are null."""

    layout: SlotLayout
    constant: float | None
    amounts: np.ndarray

    @classmethod
    def fit(
        cls, encoded_df: DataFrame, target_col: str, layout: SlotLayout
    ) -> "AdditiveModel":
        """Fit an unregularized least squares model on all rows."""
        cases = encoded_df.groupBy(*layout.widths).agg(
            F.count("*").alias("n"), F.sum(target_col).alias("total")
        )
        terms = F.array_append(layout.set_slots(), layout.size)
        pairs = cases.withColumn("a", F.explode(terms)).withColumn(
            "b", F.explode(terms)
        )
        pair_sums = collect_parameters(
            pairs.groupBy("a", "b").agg(F.sum("n"), F.sum("total")), "pairs of slots"
        )
        if not pair_sums:
            return cls(layout, None, np.zeros(layout.size))

        a, b, n, totals = map(np.array, zip(*sorted(pair_sums)))
        mean = totals[-1] / n[-1]
        # Center the target on its mean so that offers with unseen codes get a typical price.
        centered_sums = np.bincount(a, (totals - mean * n) * (a == b))
        solution = _solve_normal_equations(a, b, n, centered_sums)
        return cls(layout, float(mean + solution[-1]), solution[:-1])

    def estimate(self) -> Column:
        coefficients = array_literal(self.amounts.tolist(), "array<double>")
        contributions = (
            F.coalesce(F.get(coefficients, self.layout.slot_of(column)), F.lit(0.0))
            for column in self.layout.widths
        )
        return sum(contributions, start=F.lit(self.constant).cast("double"))


def _solve_normal_equations(
    rows: np.ndarray, columns: np.ndarray, entries: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve sparse normal equations by conjugate gradient, which handles collinear slots, unlike Gaussian elimination."""
    preconditioner = 1 / np.maximum(np.bincount(rows, entries * (rows == columns)), 1)
    solution, residual = np.zeros(len(rhs)), rhs
    direction = preconditioner * residual
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(10 * len(rhs)):
        if norm_sq <= _TOLERANCE**2 * initial_norm_sq:
            break
        matvec = np.bincount(rows, entries * direction[columns])
        if (curvature := direction @ matvec) <= _TOLERANCE * (
            direction @ (direction / preconditioner)
        ):
            break
        solution = solution + norm_sq / curvature * direction
        residual = residual - norm_sq / curvature * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (preconditioner * residual)
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
    return solution
