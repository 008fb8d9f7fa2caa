"""Multinomial naive Bayes, fitted from counts.

Label and slot co-occurrence counts are the model's sufficient statistics. They are additive,
so one aggregation serves all cross-validation folds, all months of a backtest, and an
unbounded stream.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.models.linear import LinearModel
from fareband.models.slots import SlotLayout
from fareband.models.tally import Tally
from fareband.operators.sizing import collect_parameters
from fareband.sources.tables import create_dataframe

SMOOTHING = 1.0

# Sentinel slot that is active in every row, so its count is the label's row count.
ALL_ROWS_SLOT = -1


def count_slots(cases: DataFrame, layout: SlotLayout, *group_cols: str) -> DataFrame:
    """Sum the weights ``n`` of encoded cases into ``k``, grouped by ``group_cols``, ``label`` and ``slot``."""
    slot = F.explode(F.array_append(layout.set_slots(), ALL_ROWS_SLOT))
    return (
        cases.withColumn("slot", slot)
        .groupBy(*group_cols, "label", "slot")
        .agg(F.sum("n").alias("k"))
    )


@dataclass(frozen=True)
class SlotCounts:
    """The result of ``count_slots``, keyed by label and slot."""

    layout: SlotLayout
    counts: Counter[tuple[int, int]]

    @classmethod
    def from_table(cls, counts_df: DataFrame, layout: SlotLayout) -> "SlotCounts":
        rows = collect_parameters(counts_df, "pairs of label and slot")
        return cls(layout, Counter({(row.label, row.slot): row.k for row in rows}))

    @classmethod
    def of(cls, tally: Tally) -> "SlotCounts":
        return cls.from_table(count_slots(tally.frame, tally.layout), tally.layout)

    @classmethod
    def per_part(cls, tally: Tally) -> dict[Any, "SlotCounts"]:
        """Return the slot counts for each non-empty ``part``."""
        counts_df = count_slots(tally.frame, tally.layout, "part")
        counts_by_part = defaultdict(Counter)
        for row in collect_parameters(counts_df, "counts of part, label and slot"):
            counts_by_part[row.part][row.label, row.slot] = row.k
        return {
            part: cls(tally.layout, counts) for part, counts in counts_by_part.items()
        }

    @classmethod
    def sum_of(cls, parts: Iterable["SlotCounts"], layout: SlotLayout) -> "SlotCounts":
        return cls(layout, sum((part.counts for part in parts), start=Counter()))

    def fit(
        self, smoothing: float = SMOOTHING, columns: Collection[str] | None = None
    ) -> LinearModel:
        """Fit a model over the observed labels, using only the features in ``columns`` if given."""
        slots = [
            slot
            for name in columns or self.layout.widths
            for slot in self.layout.blocks[name]
        ]
        return self._fit_slots(slots, smoothing)

    def fit_seen_slots(self) -> LinearModel:
        """Fit a model on the observed slots only; all other slots get zero weight."""
        return self._fit_slots(
            sorted({slot for _, slot in self.counts} - {ALL_ROWS_SLOT}), SMOOTHING
        )

    def _fit_slots(self, slots: list[int], smoothing: float) -> LinearModel:
        labels = sorted({label for label, _ in self.counts})
        weights = np.zeros((len(labels), self.layout.size))
        for label_index, label in enumerate(labels):
            weights[label_index, slots] = smoothed_log_probabilities(
                [self.counts[label, slot] for slot in slots], smoothing
            )
        log_priors = smoothed_log_probabilities(
            [self.counts[label, ALL_ROWS_SLOT] for label in labels], smoothing
        )
        return LinearModel(self.layout, labels, log_priors, weights)

    def parameter_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters and their counts, one row per label and slot."""
        model = self.fit()
        rows = (
            (label, column, code, self.counts[label, slot], log_thetas[slot], log_prior)
            for label, log_prior, log_thetas in zip(
                model.labels, model.intercepts, model.weights
            )
            for slot, (column, code) in enumerate(self.layout.names)
        )
        schema = "label int, column_name string, code int, k bigint, log_theta double, log_prior double"
        return create_dataframe(spark, rows, schema)


def fit_naive_bayes(train: Tally) -> LinearModel:
    return SlotCounts.of(train).fit()


def smoothed_log_probabilities(counts: list[int], smoothing: float) -> np.ndarray:
    return np.log(
        (np.array(counts, dtype=float) + smoothing)
        / (sum(counts) + smoothing * len(counts))
    )
