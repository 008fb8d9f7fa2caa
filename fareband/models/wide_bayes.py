"""Naive Bayes for feature spaces too large for memory, with the weights stored in a DataFrame.

With smoothing, all slots never observed with a label share one default weight. The table stores
only the offsets from that default for slots seen in training, and is joined by slot to score rows.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.models.linear import LinearModel, with_prediction_columns
from fareband.models.naive_bayes import (
    ALL_ROWS_SLOT,
    SMOOTHING,
    count_slots,
    fit_naive_bayes,
    smoothed_log_probabilities,
)
from fareband.models.slots import SlotLayout
from fareband.models.tally import Tally
from fareband.operators.lookups import join_lookup
from fareband.operators.sizing import Measured, materialize, measure
from fareband.sources.files import FileStore

WIDE_BAYES_FILE = "wide_bayes.json"


@dataclass(frozen=True)
class WideBayes:
    """Per-label log priors and unseen-slot weights, plus weight offsets (``gains``) for each observed ``slot``."""

    layout: SlotLayout
    labels: list[int]
    priors: list[float]
    unseen: list[float]
    gains: Measured

    @classmethod
    def fit(cls, train: Tally) -> "WideBayes":
        counts_df = count_slots(train.frame, train.layout).filter(
            F.col("slot") != ALL_ROWS_SLOT
        )
        label_totals = dict(counts_df.groupBy("label").sum("k").collect())
        n_slots = max(train.layout.size, 1)
        unseen_weights = [
            -math.log(label_totals.get(label, 0) / SMOOTHING + n_slots)
            for label in train.labels
        ]
        priors = smoothed_log_probabilities(
            [train.rows_by_label[label] for label in train.labels], SMOOTHING
        ).tolist()

        counts_by_label = F.map_from_entries(
            F.collect_list(F.struct("label", "k"))
        ).alias("by_label")
        gains = F.transform(
            array_literal(train.labels, "array<int>"),
            lambda label: F.log1p(
                F.coalesce(F.try_element_at("by_label", label), F.lit(0)) / SMOOTHING
            ),
        )
        gains_df = (
            counts_df.groupBy("slot")
            .agg(counts_by_label)
            .select("slot", gains.alias("gains"))
        )
        return cls(
            train.layout, train.labels, priors, unseen_weights, materialize(gains_df)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WideBayes":
        metadata = json.loads(
            FileStore(spark, folder).read_text(f"{folder}/{WIDE_BAYES_FILE}")
        )
        gains = measure(spark.read.parquet(f"{folder}/gains"))
        return cls(
            SlotLayout(metadata["widths"]),
            metadata["labels"],
            metadata["priors"],
            metadata["unseen"],
            gains,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.gains.frame.write.parquet(f"{folder}/gains")
        metadata = {
            "widths": dict(self.layout.widths),
            "labels": self.labels,
            "priors": self.priors,
            "unseen": self.unseen,
        }
        FileStore(spark, folder).create_text(
            f"{folder}/{WIDE_BAYES_FILE}", json.dumps(metadata)
        )

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Score encoded rows with one lookup join per feature column, then apply ``with_prediction_columns``."""
        unseen_weights = array_literal(self.unseen, "array<double>")
        gains = self.gains.narrowed(self.gains.frame.toDF("_slot", "_gains"))
        weights = F.coalesce(
            F.zip_with(unseen_weights, "_gains", lambda base, gain: base + gain),
            unseen_weights,
        )
        scores = F.when(
            F.col("_slot").isNotNull(),
            F.zip_with("_scores", weights, lambda acc, weight: acc + weight),
        )
        scored_df = encoded_df.withColumn(
            "_scores", array_literal(self.priors, "array<double>")
        )
        for column in self.layout.widths:
            joined_df = join_lookup(
                scored_df.withColumn("_slot", self.layout.slot_of(column)),
                gains,
                ["_slot"],
            )
            scored_df = joined_df.select(
                *encoded_df.columns, scores.otherwise(F.col("_scores")).alias("_scores")
            )
        return with_prediction_columns(scored_df, self.labels)


def fit_bayes_of_any_width(train: Tally) -> LinearModel | WideBayes:
    """Fit an in-memory Naive Bayes model if it is small enough, otherwise the equivalent distributed model."""
    return fit_naive_bayes(train) if train.fits_in_memory else WideBayes.fit(train)
