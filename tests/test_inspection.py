"""Tests that compare the model inspection tables with brute-force calculations on the training data."""

import numpy as np
import pandas as pd
import pytest

from fareband.plans import inspection
from fareband.plans.validation import tree_depth_sweep
from tests.coded_rows import Split, coded_offer
from tests.support import write_tables


def gini(counts: np.ndarray) -> np.ndarray:
    proportions = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return 1 - np.square(proportions).sum(axis=-1)


@pytest.fixture(scope="module")
def tree_split(data_dir) -> Split:
    return Split.of(data_dir, "b333")


@pytest.fixture(scope="module")
def nodes(spark, data_dir) -> dict:
    return {
        node.node_path: node
        for node in inspection.decision_tree_nodes(spark, data_dir).collect()
    }


def test_tree_nodes_have_correct_stats_and_optimal_splits(tree_split, nodes):
    features = tree_split.indicators(tree_split.train)
    labels = pd.get_dummies(tree_split.train.label).astype(float)

    def compute_gains(rows: np.ndarray) -> np.ndarray:
        counts = labels.values[rows].sum(axis=0)
        active = features[rows].T @ labels.values[rows]
        return len(rows) * gini(counts) - sum(
            child.sum(axis=1) * gini(child) for child in (active, counts - active)
        )

    def split_into_leaves(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        if depth == 30 or compute_gains(rows).max() < 1e-9:
            return [rows]
        split_values = features[rows, compute_gains(rows).argmax()]
        return [
            leaf
            for value in (0, 1)
            for leaf in split_into_leaves(rows[split_values == value], depth + 1)
        ]

    def is_majority_class(label: int, rows: np.ndarray) -> bool:
        counts = labels.iloc[rows].sum()
        return counts[label] == counts.max()

    pending = {"r": np.arange(len(features))}
    n_visited = 0
    while pending:
        path, rows = pending.popitem()
        node, n_visited = nodes[path], n_visited + 1
        assert (node.n, node.gini) == (
            len(rows),
            pytest.approx(gini(labels.values[rows].sum(axis=0))),
        )
        assert is_majority_class(node.prediction, rows)
        if node.split_column is None:
            assert all(
                is_majority_class(node.prediction, leaf)
                for leaf in split_into_leaves(rows, len(path) - 1)
            )
        else:
            feature_index = tree_split.slots.index((node.split_column, node.split_code))
            assert compute_gains(rows)[feature_index] == pytest.approx(
                compute_gains(rows).max()
            )
            pending |= {
                f"{path}{value}": rows[features[rows, feature_index] == value]
                for value in (0, 1)
            }
    assert n_visited == len(nodes)


def test_tree_depth_is_capped_at_30(spark, tmp_path):
    # Each of the 40 stations has a distinct label, and each split can isolate only one station.
    rows = [
        coded_offer(row_id, label=row_id % 40, origin_id=row_id % 40)
        for row_id in range(800)
    ]
    tree_nodes = inspection.decision_tree_nodes(
        spark, write_tables(tmp_path, coded_offers=rows)
    ).collect()
    assert max(len(node.node_path) for node in tree_nodes) == 1 + 30


def test_depth_sweep_matches_truncated_tree_accuracy(
    spark, data_dir, tree_split, nodes
):
    def accuracy(pdf: pd.DataFrame, depth: int) -> float:
        def is_correct(row: dict) -> bool:
            node = nodes["r"]
            while node.split_column and len(node.node_path) <= depth:
                node = nodes[
                    f"{node.node_path}{int(row[node.split_column] == node.split_code)}"
                ]
            return node.prediction == row["label"]

        return np.mean([is_correct(row) for row in pdf.to_dict("records")])

    train, test = tree_split.train, tree_split.test
    expected = [
        (d, len(train), len(test), accuracy(train, d), accuracy(test, d))
        for d in (5, 10, 20, 30)
    ]
    np.testing.assert_allclose(tree_depth_sweep(spark, data_dir).collect(), expected)
    assert expected[-1][-1] >= 0.95 * tree_split.lookup_accuracy()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_logistic_coefficients_converge_and_match_final_loss(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    split = Split.of(input_dir, "c000")
    coefficients = inspection.logistic_coefficients(spark, input_dir).toPandas()
    weights = coefficients.pivot(
        index=["column_name", "code"], columns="label", values="coefficient"
    )
    assert np.isfinite(weights.values).all() and len(weights) == len(split.slots) + 1

    features = np.column_stack(
        [np.ones(len(split.train)), split.indicators(split.train)]
    )
    logits = features @ weights.loc[[("intercept", 0), *split.slots]].values
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    one_hot_labels = pd.get_dummies(split.train.label).values
    assert np.abs(
        features.T @ (np.exp(log_probs) - one_hot_labels)
    ).max() < 0.002 * len(features)

    loss_curve = inspection.logistic_loss_curve(spark, input_dir).toPandas()
    assert (
        list(loss_curve.iteration) == list(range(len(loss_curve)))
        and len(loss_curve) <= 101
    )
    assert (loss_curve.improvement[1:] >= 0).all()
    assert loss_curve.loss.iloc[-1] == pytest.approx(
        -log_probs[one_hot_labels].mean(), abs=1e-4
    )


def test_forest_importance_ranks_predictive_column_first(spark, awkward_dir):
    ranking = inspection.forest_feature_importance(spark, awkward_dir).toPandas()
    assert sorted(zip(ranking.column_name, ranking.code)) == sorted(
        Split.of(awkward_dir, "b333").slots
    )
    assert list(ranking.place) == list(range(1, len(ranking) + 1))
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert ranking.column_name[0] == "origin_id" and ranking.column_importance[0] > 0.8


@pytest.mark.parametrize("job", inspection.JOBS)
def test_inspection_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_depth_sweep_handles_empty_input(spark, empty_dir):
    assert tree_depth_sweep(spark, empty_dir).collect() == [
        (d, 0, 0, None, None) for d in (5, 10, 20, 30)
    ]
