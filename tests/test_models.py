"""Tests that models trained on aggregated, weighted rows match MLlib models trained on the original rows."""

from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from fareband.models.catalog import load_model
from fareband.models.linear import LinearModel
from fareband.models.logistic import (
    ONE_VS_REST_ITERATIONS,
    TOLERANCE,
    fit_logistic_with_losses,
    fit_one_vs_rest,
)
from fareband.models.naive_bayes import fit_naive_bayes
from fareband.models.slots import SlotLayout
from fareband.models.tally import CASE_COLUMNS, Tally
from fareband.models.trees import (
    bootstrap_weights,
    fit_decision_tree,
    fit_random_forest,
)
from fareband.models.wide_bayes import WideBayes
from fareband.plans.training import naive_bayes_job
from fareband.plans.validation import baseline_accuracy
from fareband.plans.validation_sql import BASELINE_ACCURACY
from fareband.schemas import FEATURE_COLUMNS
from fareband.sources.tables import create_dataframe, read_table
from tests.coded_rows import coded_offer
from tests.support import assert_same_rows, get_test_data_dir, run_sql, write_tables


@pytest.fixture(scope="module")
def coded(spark):
    return read_table(spark, get_test_data_dir("sf0.001"), "coded_offers")


@pytest.fixture(scope="module")
def row_vectors(coded):
    vector_columns = [f"{column}_vector" for column in FEATURE_COLUMNS]
    encoded_df = (
        OneHotEncoder(inputCols=list(FEATURE_COLUMNS), outputCols=vector_columns)
        .fit(coded)
        .transform(coded)
    )
    return VectorAssembler(inputCols=vector_columns, outputCol="features").transform(
        encoded_df
    )


def test_feature_vectors_match_one_hot_encoder(coded, row_vectors):
    df = SlotLayout.of(coded).with_vectors(coded)
    assert dict(df.select("row_id", "features").collect()) == dict(
        row_vectors.select("row_id", "features").collect()
    )


def test_null_and_unknown_codes_encode_as_zeros(spark):
    layout = SlotLayout({"a": 2, "b": 0, "c": 1})
    df = create_dataframe(
        spark,
        [(1, 0, 0), (2, 1, 1), (None, None, -1), (0, 0, 99)],
        "a int, b int, c int",
    )
    actual = layout.with_vectors(df).select("features", layout.set_slots()).collect()
    assert [list(vector) for vector, _ in actual] == [
        [0, 1, 1],
        [0, 0, 0],
        [0, 0, 0],
        [1, 0, 0],
    ]
    assert [active_indices for _, active_indices in actual] == [[1, 2], [], [], [0]]


def test_naive_bayes_matches_mllib(coded, row_vectors):
    actual = fit_naive_bayes(Tally.of(coded))
    expected = NaiveBayes(smoothing=1.0).fit(row_vectors)
    np.testing.assert_allclose(actual.intercepts, expected.pi.toArray())
    np.testing.assert_allclose(actual.weights, expected.theta.toArray())


def test_logistic_regression_loss_matches_mllib(coded, row_vectors):
    _, actual_losses = fit_logistic_with_losses(Tally.of(coded))
    expected_losses = LogisticRegression().fit(row_vectors).summary.objectiveHistory
    assert actual_losses[-1] == pytest.approx(expected_losses[-1], abs=0.005)


def test_decision_tree_matches_mllib(coded, row_vectors):
    actual = fit_decision_tree(Tally.of(coded), max_depth=8).predict(coded)
    expected = (
        DecisionTreeClassifier(maxDepth=8).fit(row_vectors).transform(row_vectors)
    )
    assert_same_rows(
        actual.select("row_id", "prediction"),
        expected.select("row_id", F.col("prediction").cast("int")),
    )


def test_bootstrap_resamples_individual_rows_not_groups(spark):
    df = create_dataframe(spark, [(1,), (400,), (10**12,)], "n long").withColumns(
        dict.fromkeys(CASE_COLUMNS, F.lit(0))
    )
    for n, weights in df.select("n", bootstrap_weights(2_000, seed=1)).collect():
        assert np.mean(weights) == pytest.approx(n, rel=0.1)
        assert np.var(weights) == pytest.approx(n, rel=0.15)


def test_forest_depends_on_seed_but_not_partitioning(coded):
    def compute_importances(df, seed):
        return fit_random_forest(
            Tally.of(df), n_trees=4, max_depth=4, seed=seed
        ).slot_importances()

    assert compute_importances(coded.repartition(3), seed=1) == pytest.approx(
        compute_importances(coded, seed=1)
    )
    assert compute_importances(coded, seed=2) != pytest.approx(
        compute_importances(coded, seed=1)
    )


def test_ties_resolve_to_lowest_label_despite_floating_point_error(spark):
    weights = np.array([[0.3, 0.2, 0.1], [0.1, 0.2, 0.3]])
    assert sum(weights[0]) < sum(weights[1])
    model = LinearModel(
        SlotLayout({"a": 1, "b": 1, "c": 1}), [4, 9], np.zeros(2), weights
    )
    result = model.predict(
        create_dataframe(spark, [(0, 0, 0)], "a int, b int, c int")
    ).first()
    assert (result.prediction, result.confidence) == (4, pytest.approx(0.5))


@pytest.mark.parametrize("fit", [fit_logistic_with_losses, fit_decision_tree])
def test_fit_rejects_oversized_category_codes(coded, fit):
    with pytest.raises(ValueError, match="codes must be small positions"):
        fit(Tally.of(coded.withColumn("origin_id", F.col("origin_id") * 10_000_000)))


def test_reloaded_wide_bayes_matches_naive_bayes(spark, coded, tmp_path):
    train = Tally.of(coded.filter("origin_id <> 3"), layout=SlotLayout.of(coded))
    WideBayes.fit(train).save(spark, str(tmp_path))
    assert_same_rows(
        load_model(spark, str(tmp_path)).predict(coded),
        fit_naive_bayes(train).predict(coded),
    )


def test_baselines_and_naive_bayes_handle_large_category_codes(spark, tmp_path):
    rows = [
        coded_offer(row_id, label=row_id % 15, origin_id=row_id % 15)
        for row_id in range(300)
    ]
    tables = write_tables(
        tmp_path, coded_offers=[*rows, coded_offer(300, label=0, origin_id=150_000)]
    )
    assert_same_rows(
        baseline_accuracy(spark, tables), run_sql(tables, BASELINE_ACCURACY)
    )
    assert all(
        row.prediction == row.label
        for row in naive_bayes_job(spark, tables).filter("row_id < 300").collect()
    )


def test_concurrent_binary_fits_have_isolated_local_properties(
    spark, tmp_path, monkeypatch
):
    original_fit = LogisticRegression._fit
    barrier = Barrier(2, timeout=120)
    isolation_checks = []

    def fit_with_local_property(estimator, df):
        spark.sparkContext.setLocalProperty("fareband.fit", str(id(df)))
        barrier.wait()
        isolation_checks.append(
            spark.sparkContext.getLocalProperty("fareband.fit") == str(id(df))
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "_fit", fit_with_local_property)
    tables = write_tables(
        tmp_path, coded_offers=[coded_offer(n, n % 2, n % 3) for n in range(30)]
    )
    fit_one_vs_rest(Tally.of(read_table(spark, tables, "coded_offers")))
    assert isolation_checks == [True, True]


def test_one_vs_rest_matches_mllib(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        coded_offers=[coded_offer(n, 4 * (n * n % 7 % 3), n % 4) for n in range(50)],
    )
    train = Tally.of(read_table(spark, tables, "coded_offers"))
    classifier = LogisticRegression(maxIter=ONE_VS_REST_ITERATIONS, tol=TOLERANCE)
    expected = (
        OneVsRest(classifier=classifier, labelCol="label_index", weightCol="n")
        .fit(train.for_mllib())
        .models
    )
    actual = fit_one_vs_rest(train)
    assert actual.intercepts == pytest.approx(
        np.array([model.intercept for model in expected])
    )
    assert actual.weights == pytest.approx(
        np.array([model.coefficients.toArray() for model in expected])
    )
