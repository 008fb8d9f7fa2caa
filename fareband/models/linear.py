"""Linear models that score each label as an intercept plus one weight per active feature slot.

Naive Bayes, logistic regression and one-vs-rest differ only in how they fit these parameters. All
three use the same Spark SQL expression for batch and streaming inference.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.models.slots import SlotLayout
from fareband.models.tally import Tally
from fareband.sources.files import FileStore

LINEAR_MODEL_FILE = "linear_model.json"

# Scores within this tolerance are ties: they differ only because of floating-point summation order.
_TIE_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier with ascending ``labels``, each with an intercept and a row of per-slot ``weights``."""

    layout: SlotLayout
    labels: list[int]
    intercepts: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_label_shares(cls, train: Tally) -> "LinearModel":
        """Build a model from class priors alone, as a fallback when there is nothing to learn from the features."""
        priors = [train.rows_by_label[label] / train.n_rows for label in train.labels]
        return cls(
            train.layout,
            train.labels,
            np.log(priors),
            np.zeros((len(priors), train.layout.size)),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        payload = json.loads(
            FileStore(spark, model_dir).read_text(f"{model_dir}/{LINEAR_MODEL_FILE}")
        )
        layout = SlotLayout(payload["widths"])
        weights = np.reshape(payload["weights"], (len(payload["labels"]), layout.size))
        return cls(layout, payload["labels"], np.array(payload["intercepts"]), weights)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        payload = {
            "widths": dict(self.layout.widths),
            "labels": self.labels,
            "intercepts": self.intercepts.tolist(),
            "weights": self.weights.tolist(),
        }
        FileStore(spark, model_dir).create_text(
            f"{model_dir}/{LINEAR_MODEL_FILE}", json.dumps(payload)
        )

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Score encoded rows and add the columns described in ``with_prediction_columns``."""
        return with_prediction_columns(
            encoded_df.withColumn("_scores", _scores([self], F.lit(0))), self.labels
        )


def with_prediction_columns(scored_df: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Replace the per-label ``_scores`` with prediction columns; Spark prunes any that are unused.

    ``prediction`` is the label with the highest score, with ties going to the lowest label. ``chances`` is the
    softmax of the scores in the order of ``labels``, and ``confidence`` is its maximum.
    ``probability`` holds the same values indexed by band from 0, with 0 for bands not seen in training.
    """
    label_to_index = {label: index for index, label in enumerate(labels)}
    band_to_index = [
        label_to_index.get(band) for band in range(max(labels, default=-1) + 1)
    ]
    probability = F.transform(
        array_literal(band_to_index, "array<int>"),
        lambda index: F.coalesce(F.get("chances", index), F.lit(0.0)),
    )

    def shifted_exp(score: Column) -> Column:
        return F.exp(score - F.col("_best"))

    exp_sum = F.aggregate(
        "_scores", F.lit(0.0), lambda acc, score: acc + shifted_exp(score)
    )
    # Referencing the confidence column inside a lambda would recompute it for every label.
    confidences = F.array_repeat("confidence", len(labels))
    return (
        _with_prediction(scored_df, array_literal(labels, "array<int>"))
        .withColumn("confidence", F.try_divide(F.lit(1), exp_sum))
        .withColumn(
            "chances",
            F.zip_with(
                "_scores",
                confidences,
                lambda score, confidence: shifted_exp(score) * confidence,
            ),
        )
        .withColumn("probability", probability)
        .drop("_scores", "_best")
    )


def count_correct(
    cases: DataFrame, models: Sequence[LinearModel], model_indices: Column | None = None
) -> list[int]:
    """Count the correctly predicted rows for each model in one pass over the cases. Models must share a layout.

    ``model_indices`` lists the indices into ``models`` to evaluate on each case, and defaults to all of them.
    """
    if not models:
        return []
    if model_indices is None:
        model_indices = F.sequence(F.lit(0), F.lit(len(models) - 1))
    labels = array_literal([model.labels for model in models], "array<array<int>>")[
        F.col("model_no")
    ]
    cases = cases.withColumn("model_no", F.explode(model_indices))
    scored_df = cases.withColumn("_scores", _scores(models, F.col("model_no")))
    predictions = _with_prediction(scored_df, labels)
    n_correct = F.when(F.col("prediction") == F.col("label"), F.col("n")).otherwise(0)
    counts = dict(predictions.groupBy("model_no").agg(F.sum(n_correct)).collect())
    return [counts.get(model_index, 0) for model_index in range(len(models))]


def _scores(models: Sequence[LinearModel], model_index: Column) -> Column:
    """Compute an encoded row's per-label scores using the model selected by ``model_index``."""
    intercepts = array_literal(
        [model.intercepts.tolist() for model in models], "array<array<double>>"
    )[model_index]
    weights_by_slot = array_literal(
        [model.weights.T.tolist() for model in models], "array<array<array<double>>>"
    )[model_index]

    def add_slot_weights(scores: Column, slot: Column) -> Column:
        return F.zip_with(
            scores, weights_by_slot[slot], lambda score, weight: score + weight
        )

    return F.aggregate(models[0].layout.set_slots(), intercepts, add_slot_weights)


def _with_prediction(scored_df: DataFrame, labels: Column) -> DataFrame:
    """Add the maximum of ``_scores`` as ``_best`` and the corresponding label as ``prediction``."""
    is_best = F.transform(
        "_scores", lambda score: score >= F.col("_best") - _TIE_TOLERANCE
    )
    prediction = F.get(labels, F.array_position(is_best, True).cast("int") - 1)
    return scored_df.withColumn("_best", F.array_max("_scores")).withColumn(
        "prediction", prediction
    )
