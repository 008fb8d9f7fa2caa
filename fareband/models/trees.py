"""Decision tree and random forest classifiers, trained with MLlib on weighted cases."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.lots import poisson_draws
from fareband.functions.values import array_literal
from fareband.models.slots import SlotLayout
from fareband.models.tally import CASE_COLUMNS, Tally
from fareband.session import map_concurrently
from fareband.sources.files import FileStore

MAX_DEPTH = 30
FOREST_TREES = 50
FOREST_SEED = 1

TREE_MODEL_FILE = "tree_model.json"

_PREDICTED_CLASS = "_winner"


@dataclass(frozen=True)
class TreeModel:
    """One or more trees that predict by soft voting over the class probabilities of their leaves.

    The trees identify a label by its index in ``labels``. ``forest`` is None if the training set was empty.
    """

    layout: SlotLayout
    labels: list[int]
    forest: RandomForestClassificationModel | None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        metadata = json.loads(
            FileStore(spark, folder).read_text(f"{folder}/{TREE_MODEL_FILE}")
        )
        forest = (
            RandomForestClassificationModel.load(f"{folder}/forest")
            if metadata["has_forest"]
            else None
        )
        return cls(SlotLayout(metadata["widths"]), metadata["labels"], forest)

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.forest:
            self.forest.save(f"{folder}/forest")
        metadata = {
            "widths": dict(self.layout.widths),
            "labels": self.labels,
            "has_forest": bool(self.forest),
        }
        FileStore(spark, folder).create_text(
            f"{folder}/{TREE_MODEL_FILE}", json.dumps(metadata)
        )

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``prediction``: the label with the most votes. Ties resolve to the lowest label."""
        scored_df = (
            self.forest.transform(self.layout.with_vectors(encoded_df))
            if self.forest
            else encoded_df
        )
        label_index = F.col(_PREDICTED_CLASS).cast("int") if self.forest else F.lit(0)
        prediction = F.get(array_literal(self.labels, "array<int>"), label_index)
        return scored_df.select(*encoded_df.columns, prediction.alias("prediction"))

    def slot_importances(self) -> np.ndarray:
        """Return each slot's feature importance: its share of a tree's impurity decrease, averaged over trees."""
        if not self.forest:
            return np.zeros(self.layout.size)
        return self.forest.featureImportances.toArray()[: self.layout.size]


def fit_decision_tree(train: Tally, max_depth: int = MAX_DEPTH) -> TreeModel:
    """Fit a decision tree on all rows using Gini impurity, considering every slot at each split."""
    cases_df = train.for_mllib()
    forest = (
        _fit_single_tree(cases_df, cases_df.count(), max_depth, "all", seed=0)
        if train.n_rows
        else None
    )
    return TreeModel(train.layout, train.labels, forest)


def fit_random_forest(
    train: Tally,
    n_trees: int = FOREST_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = FOREST_SEED,
) -> TreeModel:
    """Fit a random forest using Gini impurity, a bootstrap sample per tree and ``sqrt`` feature subsampling.

    MLlib's bootstrap would sample whole cases, omitting even the most frequent one from a third of the
    trees. Row-level bootstrap weights are computed here instead, and the trees are fitted concurrently.
    """
    cases_df = train.for_mllib(weights=bootstrap_weights(n_trees, seed))
    sampled_df = cases_df.select(F.posexplode("draws").alias("number", "n")).filter(
        F.col("n") > 0
    )
    case_counts = dict(sampled_df.groupBy("number").count().collect())

    def fit_tree(tree_idx: int) -> RandomForestClassificationModel:
        bootstrap_df = cases_df.selectExpr(
            "features", "label_index", f"draws[{tree_idx}] AS n"
        ).filter("n > 0")
        return _fit_single_tree(
            bootstrap_df,
            case_counts[tree_idx],
            max_depth,
            "sqrt",
            seed=seed * n_trees + tree_idx,
        )

    trees = map_concurrently(cases_df.sparkSession, fit_tree, sorted(case_counts))
    return TreeModel(
        train.layout,
        train.labels,
        _merge_forests(cases_df.sparkSession, trees) if trees else None,
    )


def bootstrap_weights(n_trees: int, seed: int) -> Column:
    """Return the ``draws`` column: a case's bootstrap sample count for each tree.

    Each row is sampled Poisson(1) times, so a case of ``n`` rows is sampled Poisson(n) times. Draws
    are seeded by a hash of the case, making them independent of partitioning and task retries.
    """
    tree_ids = F.sequence(F.lit(1), F.lit(n_trees))
    hashes = F.transform(
        tree_ids, lambda tree_id: F.xxhash64(*CASE_COLUMNS, F.lit(seed), tree_id)
    )
    return poisson_draws(F.col("n"), hashes).alias("draws")


def _fit_single_tree(
    cases_df: DataFrame,
    n_cases: int,
    max_depth: int,
    feature_subset_strategy: str,
    seed: int,
) -> RandomForestClassificationModel:
    if n_cases == 1:
        # MLlib needs at least as many cases as a slot has values. A zero-weight duplicate doesn't affect the fit.
        cases_df = cases_df.union(cases_df.withColumn("n", F.lit(0)))
    return RandomForestClassifier(
        numTrees=1,
        bootstrap=False,
        impurity="gini",
        maxDepth=max_depth,
        featureSubsetStrategy=feature_subset_strategy,
        seed=seed,
        labelCol="label_index",
        weightCol="n",
        rawPredictionCol="",
        probabilityCol="",
        predictionCol=_PREDICTED_CLASS,
    ).fit(cases_df)


def _merge_forests(
    spark: SparkSession, forests: Sequence[RandomForestClassificationModel]
) -> RandomForestClassificationModel:
    """Merge single-tree forests so that predicting and saving take one step each. Only the JVM API supports this."""
    java_package = spark._jvm.org.apache.spark.ml.classification
    first = forests[0]
    trees = spark.sparkContext._gateway.new_array(
        java_package.DecisionTreeClassificationModel, len(forests)
    )
    for i, forest in enumerate(forests):
        trees[i] = forest._java_obj.trees()[0]
    java_model = java_package.RandomForestClassificationModel(
        first.uid, trees, first.numFeatures, first.numClasses
    )
    forest = RandomForestClassificationModel(java_model)
    forest.set(forest.numTrees, len(forests))
    return (
        forest.setRawPredictionCol("")
        .setProbabilityCol("")
        .setPredictionCol(_PREDICTED_CLASS)
    )
