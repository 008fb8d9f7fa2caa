"""Parameter and diagnostic tables for the fitted models. Each job fits on the same rows as its training job."""

from dataclasses import astuple, replace
from itertools import count, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.models.catalog import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
    Classifier,
)
from fareband.models.holdout import HoldOut, Trial
from fareband.models.logistic import fit_logistic, fit_logistic_with_losses
from fareband.models.naive_bayes import SlotCounts
from fareband.models.tally import Tally
from fareband.models.tree_nodes import tree_nodes
from fareband.models.trees import fit_decision_tree, fit_random_forest
from fareband.plans.training import read_coded_offers
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import create_dataframe


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes parameters per price band: the log prior, and each slot's count and log probability."""
    return SlotCounts.of(_training_rows(spark, data_dir, NAIVE_BAYES)).parameter_table(
        spark
    )


def export_band_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the naive Bayes probability of each price band for every held-out offer to CSV."""
    classifier = replace(NAIVE_BAYES, outputs=("chances",))
    trial = Trial.run(
        classifier,
        HoldOut.of(read_coded_offers(spark, data_dir), [classifier.train_share]),
    )
    band = array_literal(trial.model.labels, "array<int>")[F.col("place")]
    probabilities = (
        trial.predictions()
        .select(
            "row_id", "label", F.posexplode("chances").alias("place", "probability")
        )
        .select("row_id", band.alias("band"), "label", "probability")
    )
    OutputDir(spark, output_dir).write_csv("band_probabilities", probabilities)
    return probabilities


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logistic regression's coefficients per price band and slot, and its intercepts."""
    model = fit_logistic(_training_rows(spark, data_dir, LOGISTIC_REGRESSION))
    rows = (
        (label, *term, coefficient)
        for label, intercept, weights in zip(
            model.labels, model.intercepts, model.weights
        )
        for term, coefficient in [
            (("intercept", 0), intercept),
            *zip(model.layout.names, weights),
        ]
    )
    coefficients = create_dataframe(
        spark, rows, "label int, column_name string, code int, coefficient double"
    )
    OutputDir(spark, output_dir).write_csv("logistic_coefficients", coefficients)
    return coefficients


def logistic_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's mean training log loss per iteration, to check convergence.

    Iteration 0 is the initial model, which uses only the class priors. If ``improvement`` is still
    large in the last row, training stopped before converging.
    """
    _, losses = fit_logistic_with_losses(
        _training_rows(spark, data_dir, LOGISTIC_REGRESSION)
    )
    improvements = [
        None,
        *(previous - current for previous, current in pairwise(losses)),
    ]
    return create_dataframe(
        spark,
        zip(count(), losses, improvements),
        "iteration int, loss double, improvement double",
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decision tree's nodes with their size, impurity, prediction and split.

    ``node_path`` is ``r`` for the root; a child appends 1 if the parent's split slot is active in its rows, else 0.
    """
    nodes = tree_nodes(
        spark, fit_decision_tree(_training_rows(spark, data_dir, DECISION_TREE))
    )
    schema = "node_path string, n bigint, gini double, prediction int, split_column string, split_code int"
    return create_dataframe(spark, map(astuple, nodes), schema)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations, vehicle types, classes and duration buckets by random forest feature importance.

    ``importance`` is a slot's mean share of the trees' decrease in Gini impurity and sums to 1.
    ``column_importance`` is the sum over the slots of its column.
    """
    model = fit_random_forest(_training_rows(spark, data_dir, RANDOM_FOREST))
    importances = model.slot_importances()
    column_importances = {
        column: importances[list(block)].sum()
        for column, block in model.layout.blocks.items()
    }
    ranked = sorted(zip(model.layout.names, importances), key=lambda slot: -slot[1])
    rows = (
        (rank, column, code, importance, column_importances[column])
        for rank, ((column, code), importance) in enumerate(ranked, start=1)
    )
    return create_dataframe(
        spark,
        rows,
        "place int, column_name string, code int, importance double, column_importance double",
    )


def _training_rows(spark: SparkSession, data_dir: str, classifier: Classifier) -> Tally:
    train_fraction = classifier.train_share
    return HoldOut.of(read_coded_offers(spark, data_dir), [train_fraction]).train(
        train_fraction
    )


JOBS = (
    naive_bayes_parameters,
    export_band_probabilities,
    logistic_coefficients,
    logistic_loss_curve,
    decision_tree_nodes,
    forest_feature_importance,
)
