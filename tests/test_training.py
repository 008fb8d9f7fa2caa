"""Tests for the training jobs: held-out accuracy, saved outputs and degenerate datasets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareband.models.catalog import load_model
from fareband.plans import training
from fareband.plans.cleaning import clean
from fareband.plans.preparation import (
    STAGES,
    TRAINING_TABLE,
    clean_and_sample_offers,
    encode_training_table,
    write_training_table,
)
from fareband.plans.shared_sql import IS_ENCODABLE, IS_SAMPLED, encoded
from fareband.sources.outputs import MissingOutputError, OutputDir
from fareband.sources.tables import read_offers, read_table
from tests.coded_rows import FEATURES, Split, coded_offer, commonest, md5_hex
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    run_sql,
    session_settings,
    write_tables,
)

# Model name -> (lowest hash in the test split, minimum accuracy as a ratio of the lookup baseline).
ACCURACY_REQUIREMENTS = {
    "naive_bayes": ("c000", 0.65),
    "decision_tree": ("b333", 0.95),
    "logistic_regression": ("c000", 0.9),
    "one_vs_rest": ("c000", 0.75),
    "random_forest": ("b333", 0.85),
}


@pytest.mark.parametrize("name", ACCURACY_REQUIREMENTS)
def test_job_meets_accuracy_threshold_and_saves_requested_outputs(
    spark, data_dir, tmp_path, name
):
    first_test_hash, min_accuracy_ratio = ACCURACY_REQUIREMENTS[name]
    split = Split.of(data_dir, first_test_hash)
    result = getattr(training, f"{name}_job")(
        spark, data_dir, tmp_path, save_model=True, save_predictions=True
    )

    scored = split.test.merge(
        result.toPandas(), on=["row_id", "label"], how="outer", validate="1:1"
    )
    assert len(scored) == len(split.test)
    assert set(scored.prediction) <= set(split.train.label)
    assert (scored.groupby(FEATURES).prediction.nunique() == 1).all()
    n_correct = (scored.prediction == scored.label).sum()
    assert n_correct / len(scored) >= min_accuracy_ratio * split.lookup_accuracy()

    out = OutputDir(spark, tmp_path)
    expected = (
        name,
        len(split.train),
        len(split.test),
        n_correct,
        n_correct / len(split.test),
    )
    assert out.read(f"accuracy/{name}").collect() == [expected]
    assert_same_rows(out.read(f"predictions/{name}"), result)
    test_df = read_table(spark, data_dir, "coded_offers").join(
        result, "row_id", "left_semi"
    )
    loaded_model = load_model(spark, out.require(f"models/{name}").path)
    assert_same_rows(loaded_model.predict(test_df).select(result.columns), result)


def test_logistic_probabilities_are_indexed_by_band_with_noncontiguous_labels(
    spark, awkward_dir
):
    result = training.logistic_regression_job(spark, awkward_dir).toPandas()
    probabilities = np.array(result.probability.tolist())
    assert probabilities.shape[1] == 15
    assert list(np.flatnonzero(probabilities.sum(axis=0))) == [0, 1, 3, 10, 14]
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert list(probabilities.argmax(axis=1)) == list(result.prediction)


def test_train_all_models_reports_accuracy_per_model(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    scores = {
        row.model_name: row
        for row in training.train_all_models(spark, data_dir, tmp_path).collect()
    }
    assert scores.keys() == ACCURACY_REQUIREMENTS.keys()
    for name, (first_test_hash, min_accuracy_ratio) in ACCURACY_REQUIREMENTS.items():
        split = Split.of(data_dir, first_test_hash)
        score = scores[name]
        assert (score.n_train, score.n_test) == (len(split.train), len(split.test))
        assert (
            score.accuracy
            == score.n_correct / score.n_test
            >= min_accuracy_ratio * split.lookup_accuracy()
        )
        assert OutputDir(spark, tmp_path).read(f"accuracy/{name}").collect() == [score]


def test_end_to_end_pipeline_beats_majority_class_baseline(spark, data_dir, tmp_path):
    scores = training.raw_offers_to_model_scores(spark, data_dir, tmp_path).collect()
    sample_sql = f"(FROM ticket_offers WHERE {IS_ENCODABLE} AND {IS_SAMPLED})"
    rows = run_sql(
        data_dir, f"WITH s AS {sample_sql} SELECT id, label FROM {encoded('s', 's')}"
    ).to_pandas()

    assert [score.model_name for score in scores] == list(ACCURACY_REQUIREMENTS)
    for score in scores:
        is_test = (
            md5_hex(rows.id).str[4:8] >= ACCURACY_REQUIREMENTS[score.model_name][0]
        )
        assert (score.n_train, score.n_test) == ((~is_test).sum(), is_test.sum())
        assert (
            score.accuracy
            >= 1.5 * (rows.label[is_test] == commonest(rows.label[~is_test])).mean()
        )
    assert all(
        OutputDir(spark, tmp_path).latest(name)
        for stage in STAGES
        for name in stage.outputs
    )


def test_job_trains_on_saved_training_table_without_ids(spark, data_dir, tmp_path):
    with pytest.raises(MissingOutputError, match="training_table"):
        training.naive_bayes_job(spark, output_dir=tmp_path)
    clean_and_sample_offers(spark, data_dir, tmp_path)
    n_rows = encode_training_table(spark, output_dir=tmp_path).count()
    predictions = training.naive_bayes_job(spark, output_dir=tmp_path)

    score = OutputDir(spark, tmp_path).read("accuracy/naive_bayes").first()
    assert score.n_train + score.n_test == n_rows
    assert predictions.count() == score.n_test == pytest.approx(n_rows / 4, rel=0.25)
    assert (
        predictions.where(F.col("label") == F.col("prediction")).count()
        == score.n_correct
    )


def test_saved_table_split_is_independent_of_partition_count(spark, data_dir, tmp_path):
    write_training_table(
        OutputDir(spark, tmp_path), clean(read_offers(spark, data_dir)).repartition(4)
    )
    results = []
    for min_partitions in ("1", "4"):
        with session_settings(
            spark, {"spark.sql.files.minPartitionNum": min_partitions}
        ):
            results.append(
                training.naive_bayes_job(
                    spark, output_dir=tmp_path, save_predictions=True
                ).toArrow()
            )
    assert_same_rows(*results)
    out = OutputDir(spark, tmp_path)
    joined = out.read("predictions/naive_bayes").join(
        out.read(TRAINING_TABLE), ["row_id", "label"]
    )
    assert (
        joined.count()
        == joined.select("row_id").distinct().count()
        == results[0].num_rows
    )


def test_rerun_replaces_accuracy_output(spark, data_dir, awkward_dir, tmp_path):
    training.naive_bayes_job(spark, data_dir, tmp_path)
    n_test = training.naive_bayes_job(spark, awkward_dir, tmp_path).count()
    assert [
        row.n_test
        for row in OutputDir(spark, tmp_path).read("accuracy/naive_bayes").collect()
    ] == [n_test]


@pytest.mark.parametrize(
    ("rows", "accuracy"),
    [
        pytest.param([], None, id="no rows"),
        pytest.param([coded_offer(4, label=3)], None, id="no test row"),
        pytest.param([coded_offer(3, label=3)], 0.0, id="no training row"),
        pytest.param(
            [coded_offer(n, label=7, origin_id=n % 3) for n in range(40)],
            1.0,
            id="one label",
        ),
        pytest.param(
            [coded_offer(n, label=9 if n == 4 else 5) for n in range(40)],
            1.0,
            id="no slots",
        ),
        pytest.param(
            [coded_offer(n, 12 if n % 3 else 0, n % 3) for n in range(90)],
            1.0,
            id="two labels",
        ),
    ],
)
def test_degenerate_tables(spark, tmp_path, rows, accuracy):
    scores = training.train_all_models(
        spark, write_tables(tmp_path, coded_offers=rows)
    ).collect()
    assert [(row.n_train + row.n_test, row.accuracy) for row in scores] == [
        (len(rows), accuracy)
    ] * len(ACCURACY_REQUIREMENTS)
