"""Jobs that train the five classifiers and evaluate them on held-out offers.

A job trains on the ``coded_offers`` table if ``data_dir`` is set, and otherwise on the training
table in its output directory. It writes its accuracy to ``accuracy/<model>`` and, optionally, the
model to ``models/<model>`` and the test predictions, as Parquet or CSV, to ``predictions/<model>``.
"""

import logging
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.lots import SAMPLE_FRACTION, hash_bucket
from fareband.models import catalog
from fareband.models.catalog import CLASSIFIERS, Classifier
from fareband.models.holdout import HoldOut, Trial, accuracy, evaluate_classifiers
from fareband.models.trees import (
    FOREST_SEED,
    FOREST_TREES,
    MAX_DEPTH,
    TreeModel,
    fit_decision_tree,
    fit_random_forest,
)
from fareband.plans.preparation import TRAINING_TABLE, run_stages
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import OfferSource, create_dataframe, read_table

log = logging.getLogger(__name__)

Format = Literal["parquet", "csv"]

_SCORE_COLUMNS = "model_name string, n_train bigint, n_test bigint, n_correct bigint, accuracy double"


def naive_bayes_job(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    save_model: bool = False,
    save_predictions: bool = False,
    prediction_format: Format = "parquet",
) -> DataFrame:
    """Train multinomial naive Bayes on 75% of the encoded offers; predict the rest, with confidence scores."""
    recorder = _TrialRecorder(
        OutputDir(spark, output_dir), save_model, save_predictions, prediction_format
    )
    return _train_classifier(catalog.NAIVE_BAYES, data_dir, recorder)


def decision_tree_job(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    save_model: bool = False,
    save_predictions: bool = False,
    prediction_format: Format = "parquet",
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Train a decision tree (default max depth 30) on 70% of the encoded offers; predict the rest."""
    tree = replace(
        catalog.DECISION_TREE, fit=partial(fit_decision_tree, max_depth=max_depth)
    )
    recorder = _TrialRecorder(
        OutputDir(spark, output_dir), save_model, save_predictions, prediction_format
    )
    return _train_classifier(tree, data_dir, recorder)


def logistic_regression_job(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    save_model: bool = False,
    save_predictions: bool = False,
    prediction_format: Format = "parquet",
) -> DataFrame:
    """Train multinomial logistic regression on 75% of the encoded offers; predict the rest, with probabilities."""
    recorder = _TrialRecorder(
        OutputDir(spark, output_dir), save_model, save_predictions, prediction_format
    )
    return _train_classifier(catalog.LOGISTIC_REGRESSION, data_dir, recorder)


def one_vs_rest_job(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    save_model: bool = False,
    save_predictions: bool = False,
    prediction_format: Format = "parquet",
) -> DataFrame:
    """Train one logistic model per price band on 75% of the encoded offers; predict the rest."""
    recorder = _TrialRecorder(
        OutputDir(spark, output_dir), save_model, save_predictions, prediction_format
    )
    return _train_classifier(catalog.ONE_VS_REST, data_dir, recorder)


def random_forest_job(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    save_model: bool = False,
    save_predictions: bool = False,
    prediction_format: Format = "parquet",
    trees: int = FOREST_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = FOREST_SEED,
) -> DataFrame:
    """Train a random forest (default 50 trees, max depth 30) on 70% of the encoded offers; predict the rest."""
    fit = partial(fit_random_forest, n_trees=trees, max_depth=max_depth, seed=seed)
    recorder = _TrialRecorder(
        OutputDir(spark, output_dir), save_model, save_predictions, prediction_format
    )
    return _train_classifier(
        replace(catalog.RANDOM_FOREST, fit=fit), data_dir, recorder
    )


def train_all_models(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    *,
    save_model: bool = False,
    save_predictions: bool = False,
    prediction_format: Format = "parquet",
) -> DataFrame:
    """Train all five classifiers concurrently from a single scan of the offers and compare their accuracy."""
    recorder = _TrialRecorder(
        OutputDir(spark, output_dir), save_model, save_predictions, prediction_format
    )
    return evaluate_classifiers(_read_coded(recorder.out, data_dir), recorder.record)


def export_model_predictions(
    spark: SparkSession, data_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Export the test predictions of all five classifiers to CSV and return the exported rows.

    Naive Bayes and logistic regression include per-band probabilities, and tree models include
    each row's active feature indices. Arrays are serialized as JSON.
    """
    out = OutputDir(spark, output_dir)
    probabilistic = (catalog.NAIVE_BAYES, catalog.LOGISTIC_REGRESSION)
    classifiers = [
        (
            replace(classifier, outputs=("prediction", "probability"))
            if classifier in probabilistic
            else classifier
        )
        for classifier in CLASSIFIERS
    ]

    def export_predictions(trial: Trial) -> DataFrame:
        name = trial.classifier.name
        scored_df = trial.answered_rows()
        probability = (
            F.col("probability")
            if "probability" in scored_df.columns
            else F.lit(None).cast("array<double>")
        )
        active_indices = F.when(
            F.lit(isinstance(trial.model, TreeModel)), trial.model.layout.set_slots()
        )
        array_columns = probability.alias("probability"), active_indices.alias(
            "set_slots"
        )
        out.write_csv(
            f"prediction_exports/{name}",
            scored_df.select("row_id", "label", "prediction", *array_columns),
        )
        return out.read(f"prediction_exports/{name}").select(
            F.lit(name).alias("model_name"), "*"
        )

    return evaluate_classifiers(
        _read_coded(out, data_dir), export_predictions, classifiers
    )


def raw_offers_to_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: OfferSource = "table",
    share: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Run the end-to-end pipeline: the four preparation stages, then all five classifiers on their output."""
    out = OutputDir(spark, output_dir)
    run_stages(out, data_dir, source, share)
    return train_all_models(spark, output_dir=out.path).drop("n_correct")


def read_coded_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``coded_offers`` and add ``lot``, the hash bucket used for every train/test split."""
    return read_table(spark, data_dir, "coded_offers").withColumn(
        "lot", hash_bucket("row_id")
    )


def _read_coded(out: OutputDir, data_dir: str | None) -> DataFrame:
    if data_dir:
        return read_coded_offers(out.spark, data_dir)
    # Sampled ids all have a low first hash bucket, so split on the second, independent one.
    return (
        out.read(TRAINING_TABLE)
        .withColumnRenamed("id", "row_id")
        .withColumn("lot", hash_bucket("row_id", draw=1))
    )


@dataclass(frozen=True)
class _TrialRecorder:
    """Writes a trial's metrics and optional artifacts to the output directory."""

    out: OutputDir
    save_model: bool
    save_predictions: bool
    prediction_format: Format

    def record(self, trial: Trial) -> DataFrame:
        """Save a trial's results and return its row of the accuracy table."""
        name = trial.classifier.name
        n_correct = trial.count_correct()
        score = (
            name,
            trial.n_train,
            trial.n_test,
            n_correct,
            accuracy(n_correct, trial.n_test),
        )
        log.info("%s: %d training rows, %d test rows, %d right, accuracy %s", *score)
        score_df = create_dataframe(self.out.spark, [score], _SCORE_COLUMNS)
        self.out.write_csv(f"accuracy/{name}", score_df)
        if self.save_model:
            with self.out.new_version(f"models/{name}") as model_dir:
                trial.model.save(self.out.spark, model_dir)
        if self.save_predictions:
            publish = (
                self.out.write_csv
                if self.prediction_format == "csv"
                else self.out.publish_parquet
            )
            publish(f"predictions/{name}", trial.predictions())
        return score_df


def _train_classifier(
    classifier: Classifier, data_dir: str | None, recorder: _TrialRecorder
) -> DataFrame:
    trial = Trial.run(
        classifier,
        HoldOut.of(_read_coded(recorder.out, data_dir), [classifier.train_share]),
    )
    recorder.record(trial)
    return trial.predictions()


JOBS = (
    naive_bayes_job,
    decision_tree_job,
    logistic_regression_job,
    one_vs_rest_job,
    random_forest_job,
    train_all_models,
    export_model_predictions,
    raw_offers_to_model_scores,
)
