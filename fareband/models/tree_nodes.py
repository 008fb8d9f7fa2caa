"""Extract the nodes of a fitted decision tree for inspection and pruning by depth."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.models.trees import TreeModel
from fareband.operators.sizing import collect_parameters
from fareband.session import scratch_path
from fareband.sources.files import FileStore


@dataclass(frozen=True)
class Node:
    """A tree node. ``path`` is ``r`` for the root; a child appends its value (0 or 1) of the parent's split slot."""

    path: str
    n: int
    gini: float
    prediction: int
    split_column: str | None
    split_code: int | None


def tree_nodes(spark: SparkSession, model: TreeModel) -> list[Node]:
    """Return the nodes of a single-tree model in preorder, which matches MLlib's leaf order."""
    if not model.forest:
        return []
    # PySpark exposes node counts only in the saved model: one row per node, numbered depth first.
    temp_dir = scratch_path(spark)
    model.forest.save(temp_dir)
    node_rows = collect_parameters(
        spark.read.parquet(f"{temp_dir}/data").select("nodeData.*"), "tree nodes"
    )
    FileStore(spark, temp_dir).remove_folder(temp_dir)

    slot_names = model.layout.names
    paths, nodes = {0: "r"}, []
    for row in sorted(node_rows, key=lambda row: row.id):
        path, split = paths.pop(row.id), (None, None)
        if row.leftChild >= 0:
            split = slot_names[row.split.featureIndex]
            left_value = int(row.split.leftCategoriesOrThreshold[0])
            paths[row.leftChild], paths[row.rightChild] = (
                f"{path}{left_value}",
                f"{path}{1 - left_value}",
            )
        counts = np.array(row.impurityStats)
        gini = 1.0 - float(np.square(counts / counts.sum()).sum())
        nodes.append(
            Node(path, int(counts.sum()), gini, model.labels[counts.argmax()], *split)
        )
    return nodes


def predict_by_depth(
    model: TreeModel, df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Add ``predictions`` to encoded rows: the tree's prediction when pruned to each of ``depths``.

    A split doesn't depend on the splits below it, so pruning is equivalent to fitting a shallower tree.
    """
    nodes = tree_nodes(df.sparkSession, model)
    if not nodes:
        return df.withColumn("predictions", F.lit(None).cast("array<int>"))
    predictions = {node.path: node.prediction for node in nodes}
    leaves = [node for node in nodes if node.split_column is None]
    leaf_preds = [
        [predictions[leaf.path[: 1 + depth]] for depth in depths] for leaf in leaves
    ]

    scored_df = model.forest.transform(
        model.layout.with_vectors(df), {model.forest.leafCol: "_leaves"}
    )
    leaf_idx = vector_to_array("_leaves")[0].cast("int")
    return scored_df.select(
        *df.columns,
        array_literal(leaf_preds, "array<array<int>>")[leaf_idx].alias("predictions"),
    )
