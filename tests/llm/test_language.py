"""Tests for language identification, evaluated on held-out texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareband.llm.classifier import LABELS_SETTING, MAX_LABELS
from fareband.llm.ftrl import CharGrams
from fareband.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from fareband.llm.queries import language_id
from fareband.llm.tables import read_corpus_table
from fareband.sources.tables import create_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    BLANK_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_test_data_dir, rows_of, session_settings


def labelled_texts(spark, n_texts: int, seed: int, error_rate: float = 0.0):
    """Generate texts in the synthetic languages, each labelled at random with probability ``error_rate``."""
    rng, rows = random.Random(seed), []
    for language in rng.choices(list(SYLLABLES), weights=[6, 3, 1], k=n_texts):
        label = rng.choice(list(SYLLABLES)) if rng.random() < error_rate else language
        rows.append((random_text(rng, rng.randint(3, 40), language), label))
    return create_dataframe(
        spark,
        [*rows, (None, "north"), ("123", "south"), ("unlabelled", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled_texts(spark, 300, seed=1), rows_per_language=50)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_test_data_dir("sf0.01")
    predictions = (
        language_id(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, rng, tmp_path):
    labels = [
        "secret" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "north"
        for doc_id in range(20)
    ]
    rows = [
        (doc_id, random_text(rng, 9), label, None, None)
        for doc_id, label in enumerate(labels)
    ]
    predictions_df = language_id(spark, write_corpus(spark, tmp_path, documents=rows))
    assert {row.lang_pred for row in predictions_df.collect()} == {"north"}


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    noisy_model = fit_language_model(
        labelled_texts(spark, 3000, seed=2, error_rate=0.3)
    )
    predictions_df = identify_language(
        labelled_texts(spark, 1500, seed=3, error_rate=0.3), noisy_model
    )
    confidence, accuracy = predictions_df.agg(
        F.avg("score"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    ).first()
    assert accuracy > 0.72 and abs(confidence - accuracy) < 0.06


def test_model_is_sparse_and_independent_of_partitioning(spark, model):
    refitted_model = fit_language_model(
        labelled_texts(spark, 300, seed=1).repartition(5), rows_per_language=50
    )
    assert (
        np.allclose(refitted_model.weights, model.weights, atol=1e-5)
        and refitted_model.temperature == model.temperature
    )
    is_seen = model.idf < model.idf.max()
    assert 0 < np.count_nonzero(model.weights) < 0.9 * is_seen.sum() * len(model.labels)


def test_raises_on_too_many_languages(spark):
    rows = [("words", f"language {i}") for i in range(MAX_LABELS + 1)]
    with pytest.raises(ValueError, match=LABELS_SETTING):
        fit_language_model(create_dataframe(spark, rows, "text string, lang string"))


def test_language_limit_is_configurable(spark):
    labelled_df = labelled_texts(spark, 60, seed=1)
    with session_settings(spark, {LABELS_SETTING: "2"}), pytest.raises(
        ValueError, match="more than 2 labels"
    ):
        fit_language_model(labelled_df)
    with session_settings(spark, {LABELS_SETTING: "3"}):
        assert fit_language_model(labelled_df).labels == tuple(sorted(SYLLABLES))


def test_ngrams_do_not_cross_text_boundaries():
    vectorizer = CharGrams()
    texts = ["İab", None, "b", "abab 🚆"]
    batch_counts = vectorizer.counts(pa.array(texts))
    per_text_counts = [
        vectorizer.counts(pa.array([text], pa.string())) for text in texts
    ]
    assert batch_counts.features.tolist() == [
        feature for counts in per_text_counts for feature in counts.features
    ]
    assert batch_counts.values.tolist() == [
        count for counts in per_text_counts for count in counts.values
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, rng):
    mostly_east = f"{random_text(rng, 300)} {random_text(rng, 100_000, 'east')}"
    rows = [
        *enumerate([*BLANK_TEXTS, "12 + 3?", mostly_east]),
        *[(None, random_text(rng, 9, "south").upper())] * 2,
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows), "score", "chances")
    predictions_df = identify_language(docs_df, model)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]
    assert rows_of(
        predictions_df.select("doc_id", "lang_pred", F.col("score") > 0)
    ) == [
        *[(None, "south", True)] * 2,
        *((doc_id, "und", False) for doc_id in range(4)),
        (4, "east", True),
    ]
    filtered_df = filter_by_language_score(docs_df, model)
    assert rows_of(filtered_df.select("doc_id", "score")) == [
        (None, "mine"),
        (None, "mine"),
        (4, "mine"),
    ]


def test_empty_tables(spark, model):
    docs_df = make_docs_df(spark, [(1, "words")])
    assert identify_language(docs_df.limit(0), model).isEmpty()
    untrained_model = fit_language_model(labelled_texts(spark, 0, seed=1))
    assert rows_of(identify_language(docs_df, untrained_model)) == [
        (1, "words", "und", 0.0)
    ]
    assert filter_by_language_score(docs_df, untrained_model).count() == 1
