"""Training data aggregated into distinct, weighted cases.

All features are categorical, so rows with the same codes and label are interchangeable. A single
scan counts each distinct combination (a *case*), and models are fitted with the counts as sample
weights. This is equivalent to fitting on the raw rows, but the cost of the hundreds of training
passes is independent of the row count. The cases remain a distributed DataFrame.
"""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.models.slots import SlotLayout, nominal
from fareband.operators.counts import count_by
from fareband.operators.sizing import (
    PARAMETERS_SETTING,
    checkpoint,
    collect_parameters,
    parameter_limit,
)
from fareband.schemas import FEATURE_COLUMNS

CASE_COLUMNS = (*FEATURE_COLUMNS, "label")

_CASES_PER_TASK = 50_000


@dataclass(frozen=True)
class Tally:
    """Row count ``n`` per case and ``part``, where a part is a data split such as a fold or a month."""

    frame: DataFrame
    layout: SlotLayout
    rows_by_part_and_label: Mapping[tuple[Any, int], int]
    n_tasks: int

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        part: Column | int = 0,
        layout: SlotLayout | None = None,
    ) -> "Tally":
        """Aggregate encoded, labelled rows. By default, the layout is inferred from the maximum codes."""
        counts_df = checkpoint(
            count_by(encoded_df.withColumn("part", F.lit(part)), *CASE_COLUMNS, "part")
        )
        max_codes = [F.max(column).alias(column) for column in FEATURE_COLUMNS]
        stats_df = counts_df.groupBy("part", "label").agg(
            F.sum("n").alias("n"), F.count("*").alias("cases"), *max_codes
        )
        groups = collect_parameters(stats_df, "labels")
        layout = layout or SlotLayout.below_largest(
            {
                column: max((group[column] or 0 for group in groups), default=0)
                for column in FEATURE_COLUMNS
            }
        )
        row_counts = {(group.part, group.label): group.n for group in groups}
        return cls(
            counts_df,
            layout,
            row_counts,
            1 + sum(group.cases for group in groups) // _CASES_PER_TASK,
        )

    @property
    def fits_in_memory(self) -> bool:
        """Whether a model with one weight per label and slot is small enough to hold in memory in every task."""
        return len(self.labels) * (self.layout.size + 1) <= parameter_limit(
            self.frame.sparkSession
        )

    def require_room(self) -> None:
        """Raise if MLlib would run out of memory, as each task keeps statistics for every label and slot."""
        if not self.fits_in_memory:
            raise ValueError(
                f"{len(self.labels):,} labels and {self.layout.size:,} slots are more than {PARAMETERS_SETTING} "
                "allows; codes must be small positions, not ids."
            )

    @property
    def parts(self) -> list:
        return sorted({part for part, _ in self.rows_by_part_and_label})

    @property
    def rows_by_label(self) -> Counter[int]:
        counts = Counter()
        for (_, label), n in self.rows_by_part_and_label.items():
            counts[label] += n
        return counts

    @property
    def labels(self) -> list[int]:
        return sorted(self.rows_by_label)

    @property
    def n_rows(self) -> int:
        return sum(self.rows_by_part_and_label.values())

    def only(self, parts: Collection) -> "Tally":
        """Filter to the given parts, keeping the layout of the full dataset."""
        row_counts = {
            key: n for key, n in self.rows_by_part_and_label.items() if key[0] in parts
        }
        filtered_df = self.frame.filter(F.col("part").isin(list(parts)))
        return replace(self, frame=filtered_df, rows_by_part_and_label=row_counts)

    def cases(self) -> DataFrame:
        """Return one row per case, with its count ``n`` summed over all parts."""
        if len(self.parts) > 1:
            return self.frame.groupBy(*CASE_COLUMNS).agg(F.sum("n").alias("n"))
        return self.frame.drop("part")

    def for_mllib(self, weights: Column | str = "n") -> DataFrame:
        """Return the cases as ``features``, ``label_index`` and weights, checkpointed for iterative training.

        ``label_index`` is the label's position in ``labels``: MLlib needs contiguous labels, and an
        empty price band leaves a gap.
        """
        self.require_room()
        position = (
            F.array_position(array_literal(self.labels, "array<int>"), F.col("label"))
            - 1
        )
        label_index = nominal(position, "label_index", max(len(self.labels), 2))
        cases_df = self.layout.with_vectors(self.cases().coalesce(self.n_tasks))
        return checkpoint(cases_df.select("features", label_index, weights))
