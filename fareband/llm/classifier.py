"""A calibrated text classifier: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all examples. The weights are fitted on a bounded sample, partitioned into
groups. Each group runs FTRL updates in its own task, and the optimiser states are averaged after every epoch. Part
of the sample is held out for temperature scaling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareband.llm.arrays import to_list_array, text_slices
from fareband.llm.ftrl import N_FEATURES, CharGrams, Ftrl, log_softmax, softmax
from fareband.llm.staging import limit_text_batches, materialise

# Limit the number of labels, because the model is held in memory and sent to every task.
LABELS_SETTING = "fareband.maxLabels"
MAX_LABELS = 200

# Small enough for a batch's n-grams to fit in the CPU cache.
_BATCH_BYTES = 128 * 1024
_ROWS_PER_GROUP, _ROWS_PER_STEP = 2000, 32
_EPOCHS, _LEAST_STEPS_PER_EPOCH = 2, 100
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classifier. Uses one megabyte per label, regardless of the training data."""

    labels: tuple[str, ...]
    grams: CharGrams
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    log_priors: np.ndarray | float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        batches = (
            self.grams.tf_idf(texts[rows], self.idf)
            for rows in text_slices(texts, _BATCH_BYTES)
        )
        return (
            np.concatenate([batch.times(self.weights) for batch in batches])
            / self.temperature
            + self.log_priors
        )

    def posterior(self, text: Column) -> Column:
        """Return class probabilities for the full text, in ``labels`` order. Null is treated as an empty string."""
        if not self.labels:
            return F.array().cast("array<double>")
        return F.arrow_udf(
            lambda texts: _matrix_to_list_array(softmax(self.logits(texts))),
            "array<double>",
        )(text)


def fit_classifier(
    examples_df: DataFrame,
    grams: CharGrams = CharGrams(),
    optimiser: Ftrl = Ftrl(),
    *,
    rows_per_label: int = 2500,
    max_labels: int | None = None,
    restore_priors: bool = False,
) -> TextClassifier:
    """Fit a classifier that predicts the string ``label`` from ``text``, ignoring rows where either is null.

    The weights are fitted on at most ``rows_per_label`` distinct texts per label, sampled by hash.
    Each label uses memory in every task, so exceeding ``max_labels`` (default: the ``fareband.maxLabels``
    setting) raises ``ValueError``. The model does not depend on input order or partitioning, and empty input
    produces a model with no labels. Sampling balances the classes, which benefits rare labels; set
    ``restore_priors`` to adjust the probabilities back to the original class distribution.
    """
    limit_text_batches(examples_df.sparkSession)
    limit_name = "max_labels"
    if max_labels is None:
        limit_name = LABELS_SETTING
        max_labels = int(
            examples_df.sparkSession.conf.get(LABELS_SETTING, str(MAX_LABELS))
        )
    examples_df = examples_df.select("text", F.col("label").cast("string")).dropna()
    label_counts = dict(
        sorted(examples_df.groupBy("label").count().limit(max_labels + 1).collect())
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"Found more than {max_labels:,} labels. If that is right, raise {limit_name}."
        )
    shape = (len(label_counts), N_FEATURES)
    model = TextClassifier(
        tuple(label_counts),
        grams,
        _compute_idf(examples_df, grams),
        np.zeros(shape, np.float32),
    )
    if not label_counts:
        return model
    sample_df = _sample_per_label(examples_df, label_counts, rows_per_label)
    is_holdout = F.col("rank") % _CALIBRATION_STRIDE == 0
    model = replace(
        model, weights=_fit_weights(sample_df.filter(~is_holdout), model, optimiser)
    )
    model = replace(
        model, temperature=_fit_temperature(sample_df.filter(is_holdout), model)
    )
    if not restore_priors:
        return model
    n_sampled = dict(sample_df.groupBy("label_no").count().collect())
    return replace(
        model,
        log_priors=np.log(
            [n / n_sampled.get(i, 1) for i, n in enumerate(label_counts.values())]
        ),
    )


def _compute_idf(examples_df: DataFrame, grams: CharGrams) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for rows in text_slices(batch["text"], _BATCH_BYTES):
                np.add.at(doc_freqs, grams.counts(batch["text"][rows]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = examples_df.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, n bigint"
    )
    feature_counts = (
        partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    doc_freqs = np.zeros(N_FEATURES)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts["n"].to_numpy()
    # The intercept feature occurs in every document, so the maximum frequency equals the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_label(
    examples_df: DataFrame, label_counts: dict[str, int], rows_per_label: int
) -> DataFrame:
    """Return a stratified sample as ``(label_no, rank, text)``, downsampling before the shuffle to avoid skew."""
    indexed_df = examples_df.select(
        (F.array_position(F.lit(list(label_counts)), F.col("label")) - 1).alias(
            "label_no"
        ),
        "text",
    )
    text_hash = F.xxhash64("text")
    n_distinct = dict(
        indexed_df.groupBy("label_no").agg(F.approx_count_distinct(text_hash)).collect()
    )
    fractions = F.lit(
        [1.25 * rows_per_label / n_distinct[i] for i in range(len(label_counts))]
    )
    sample_df = indexed_df.filter(
        text_hash / 2.0**64 + 0.5 <= F.get(fractions, F.col("label_no").cast("int"))
    ).distinct()
    ranked_df = sample_df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("label_no").orderBy(text_hash, "text")),
    )
    return materialise(ranked_df.filter(F.col("rank") <= rows_per_label)).frame


def _fit_weights(
    train_df: DataFrame, model: TextClassifier, optimiser: Ftrl
) -> np.ndarray:
    n_groups = math.ceil(train_df.count() / _ROWS_PER_GROUP)
    shuffle_key = F.xxhash64("label_no", "rank")
    keyed_df = train_df.withColumns(
        {"turn": shuffle_key, "group": F.pmod(shuffle_key, F.lit(n_groups))}
    )
    groups = keyed_df.repartition(2 * n_groups, "group").groupBy("group")
    state = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(_EPOCHS):

        def train_group(group: pa.Table) -> pa.Table:
            return _compute_state_deltas(group.sort_by("turn"), state, model, optimiser)

        deltas_df = groups.applyInArrow(train_group, "cell bigint, change double")
        mean_deltas = (
            deltas_df.groupBy("cell")
            .agg((F.sum("change") / n_groups).alias("change"))
            .toArrow()
        )
        state.flat[mean_deltas["cell"].to_numpy()] += mean_deltas["change"].to_numpy()
    return optimiser.weights(*state)


def _compute_state_deltas(
    group: pa.Table, initial_state: np.ndarray, model: TextClassifier, optimiser: Ftrl
) -> pa.Table:
    record_batches = group.combine_chunks().to_batches(_ROWS_PER_STEP)
    batches = [
        (model.grams.tf_idf(batch["text"], model.idf), batch["label_no"].to_numpy())
        for batch in record_batches
    ]
    state = initial_state.copy()
    optimiser.learn(
        *state, batches, n_passes=math.ceil(_LEAST_STEPS_PER_EPOCH / len(batches))
    )
    deltas = (state - initial_state).ravel()
    return pa.table(
        {"cell": np.flatnonzero(deltas), "change": deltas[deltas != 0].astype(float)}
    )


def _fit_temperature(holdout_df: DataFrame, model: TextClassifier) -> float:
    """Return the temperature that minimises cross-entropy on the holdout set, or 1 if the set is empty."""
    logits_udf = F.arrow_udf(
        lambda texts: _matrix_to_list_array(model.logits(texts)), "array<double>"
    )
    scored = holdout_df.select("label_no", logits_udf("text").alias("logits")).toArrow()
    if not len(scored):
        return 1.0
    logits = (
        scored["logits"].combine_chunks().flatten().to_numpy().reshape(len(scored), -1)
    )
    # As in Platt scaling, smooth the targets by one pseudo-count so that a perfect classifier's logits stay finite.
    targets = np.full(logits.shape, 1 / len(model.labels))
    targets[np.arange(len(scored)), scored["label_no"].to_numpy()] += len(scored)
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: -(
                targets * log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
