"""Tests for the model reports, using small synthetic datasets that can be verified by hand."""

import csv
import hashlib
import json
import math
from collections import Counter
from itertools import count, islice

import numpy as np
import pandas as pd
import pytest

from fareband.plans.deliveries_sql import MERGE_OFFER_FEED
from fareband.plans.importance import permutation_importance
from fareband.plans.monitoring import model_agreement
from fareband.plans.pricing import (
    REGRESSION_ERROR,
    predicted_price_error,
    price_interval_coverage,
    price_regression_job,
)
from fareband.plans.promotion import load_deployed_model, retrain_and_promote_model
from fareband.plans.shared_sql import IS_ENCODABLE
from fareband.plans.timing import time_label_association
from fareband.plans.training import export_model_predictions, naive_bayes_job
from fareband.plans.validation import monthly_backtest, sample_size_sweep
from fareband.schemas import CATEGORY_COLUMNS
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import read_table
from tests.coded_rows import coded_offer, md5_hex
from tests.support import assert_same_rows, offer, rows_of, run_sql, utc, write_tables

MODELS = [
    "decision_tree",
    "logistic_regression",
    "naive_bayes",
    "one_vs_rest",
    "random_forest",
]
CUT_AT_50 = [{"column_name": "price", "cut_no": 1, "cut": 50.0}]


def ids_in_hash_ranges(
    n: int, split: tuple[str, str], sample: tuple[str, str] = ("0", "g")
) -> list[int]:
    """Return the first `n` ids whose split and sample hash buckets fall in the given half-open hex ranges."""
    hashes = ((id, hashlib.md5(str(id).encode()).hexdigest()) for id in count())
    matching_ids = (
        id
        for id, md5 in hashes
        if split[0] <= md5 < split[1] and sample[0] <= md5[4:] < sample[1]
    )
    return list(islice(matching_ids, n))


# Ids whose train/test assignment is the same in every split.
TRAINING = ids_in_hash_ranges(400, ("0", "b"))
TESTING = ids_in_hash_ranges(400, ("c", "g"))


def test_pairwise_model_agreement(spark, tmp_path):
    predictions = [
        (1, "a", 0, 5),
        (1, "a", 5, 5),
        (1, "b", 4, 5),
        (2, "a", 3, 3),
        (2, "b", 3, 3),
        (2, "c", 1, None),
    ]
    fields = ("log_id", "case_id", "model_name", "prediction", "label")
    log = [
        dict(zip(fields, (log_id, *row)))
        for log_id, row in enumerate([*predictions, (3, "d", 1, 1)])
    ]
    agreement_df = model_agreement(
        spark, write_tables(tmp_path, prediction_log=log * 2)
    )
    assert rows_of(agreement_df) == [
        ("a", "b", 2, 1, 1, 0),
        ("a", "c", 1, 0, 0, 0),
        ("b", "c", 1, 0, 0, 0),
    ]


def test_label_is_associated_with_hour_but_not_weekday(spark, tmp_path):
    departures = [utc(2024, 3, day, hour) for day in (1, 2) for hour in (8, 20)]
    offers = [
        offer(id, departure=time, price=5.0 * time.hour)
        for id, time in enumerate(departures)
    ]
    tables = write_tables(tmp_path, ticket_offers=offers, band_cuts=CUT_AT_50)
    assert rows_of(time_label_association(spark, tables)) == [
        ("departure_hour", 4.0, 1, 1.0),
        ("departure_month", 0.0, 0, None),
        ("departure_weekday", 0.0, 1, 0.0),
        ("weeks_ahead", 0.0, 0, None),
    ]


def test_backtest_accuracy_recovers_one_month_after_price_change(spark, tmp_path):
    by_month = {
        1: [("Alder", 20), ("Cedar", 80)],
        2: [("Alder", 80)] * 4 + [("Cedar", 80)],
        3: [("Alder", 80)],
    }
    rows = [
        (month, *row) for month, month_rows in by_month.items() for row in month_rows
    ]
    offers = [
        offer(id, insert_date=utc(2024, month, 9), origin=name, price=price)
        for id, (month, name, price) in enumerate(rows)
    ]
    codes = [
        {"column_name": "origin", "category": name, "code": code}
        for code, name in enumerate(["Alder", "Cedar"])
    ]
    scores = monthly_backtest(
        spark,
        write_tables(
            tmp_path, ticket_offers=offers, code_book=codes, band_cuts=CUT_AT_50
        ),
    )
    assert rows_of(scores) == [
        (utc(2024, 2, 1).date(), 2, 5, 0.2),
        (utc(2024, 3, 1).date(), 7, 1, 1.0),
    ]


def test_sweep_accuracy_increases_with_sample_size(spark, tmp_path):
    sample_ranges = [("00", "02"), ("04", "0c"), ("1", "4"), ("4", "g")]
    ids = [
        id
        for hash_range in sample_ranges
        for id in ids_in_hash_ranges(1, ("0", "b"), hash_range)
    ]
    rows = [coded_offer(id, label=code, origin_id=code) for code, id in enumerate(ids)]
    rows += [
        coded_offer(id, label=code, origin_id=code)
        for code, id in enumerate(TESTING[:5])
    ]
    sweep_df = sample_size_sweep(spark, write_tables(tmp_path, coded_offers=rows))
    assert rows_of(sweep_df) == [
        (frac, n, 5, n / 5, n / 5)
        for n, frac in enumerate((0.01, 0.05, 0.25, 1.0), start=1)
    ]


@pytest.fixture
def origin_tells_the_band(tmp_path) -> str:
    rows = [
        coded_offer(id, label=3 * (n % 2), origin_id=n % 2)
        for n, id in enumerate(TRAINING + TESTING)
    ]
    return write_tables(
        tmp_path / "in", coded_offers=[*rows[1:], rows[0] | {"origin_id": 2}]
    )


def test_only_predictive_feature_has_permutation_importance(
    spark, origin_tells_the_band
):
    importances = permutation_importance(spark, origin_tells_the_band).collect()
    assert len(importances) == 25 and {
        (row.n_test, row.accuracy) for row in importances
    } == {(400, 1.0)}
    for row in importances:
        assert row.accuracy_lost == (
            pytest.approx(0.5, abs=0.1) if row.column_name == "origin_id" else 0
        )


def test_prediction_export_includes_array_columns(
    spark, origin_tells_the_band, tmp_path
):
    exported = export_model_predictions(
        spark, origin_tells_the_band, tmp_path
    ).collect()
    assert Counter(row.model_name for row in exported) == dict.fromkeys(MODELS, 400)
    for row in exported:
        assert row.prediction == row.label
        assert row.set_slots == (
            [row.label // 3]
            if row.model_name in ("decision_tree", "random_forest")
            else None
        )
        if row.model_name in ("naive_bayes", "logistic_regression"):
            assert (len(row.probability), sum(row.probability)) == (4, pytest.approx(1))
            assert np.argmax(row.probability) == row.label
        else:
            assert row.probability is None
    files = (tmp_path / "prediction_exports" / "naive_bayes").glob("*.csv")
    records = [
        record
        for path in files
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    probabilities = {
        row.row_id: row.probability
        for row in exported
        if row.model_name == "naive_bayes"
    }
    assert {
        int(record["row_id"]): json.loads(record["probability"]) for record in records
    } == probabilities


def test_job_saves_predictions_as_parquet_or_csv(
    spark, origin_tells_the_band, tmp_path
):
    for fmt in ("parquet", "csv"):
        df = naive_bayes_job(
            spark,
            origin_tells_the_band,
            tmp_path,
            save_predictions=True,
            prediction_format=fmt,
        )
        saved_df = spark.read.load(
            f"{tmp_path}/predictions/naive_bayes", fmt, df.schema, header=True
        )
        assert_same_rows(saved_df, df)


def test_price_errors_are_reported_in_currency_units(spark, tmp_path):
    # The cut points are 20, 20.0001, ... and 80, 80.0001, ..., so 23 and 26 share a band and 83 is alone in its band.
    train = [("Alder", 20.0)] * 30 + [("Cedar", 80.0)] * 30 + [("Dale", 23.0)]
    test = [("Alder", 20.0), ("Alder", 26.0), ("Alder", 80.0), ("Cedar", 83.0)]
    rows = [*zip(TRAINING, train), *zip(TESTING, test)]
    tables = write_tables(
        tmp_path,
        ticket_offers=[
            offer(id, origin=name, price=price) for id, (name, price) in rows
        ],
    )
    routes = [
        ("Alder", "Birch", 3, (0 + 6 + 60) / 3, (0 + 3 + 0) / 3),
        ("Cedar", "Birch", 1, 3.0, None),
    ]
    assert rows_of(predicted_price_error(spark, tables)) == [
        (name, *route) for name in MODELS for route in routes
    ]


def test_price_intervals_widen_with_confidence_level(spark, tmp_path):
    # For Alder, a price of 80 has 15% probability, below the 25% that the narrowest interval excludes in each tail.
    train = [("Alder", 20.0)] * 34 + [("Alder", 80.0)] * 6 + [("Cedar", 80.0)] * 20
    test = [("Alder", 20.0), ("Alder", 80.0), ("Cedar", 80.0), ("Cedar", 95.0)]
    rows = [*zip(TRAINING, train), *zip(TESTING, test)]
    tables = write_tables(
        tmp_path,
        ticket_offers=[
            offer(id, origin=name, price=price) for id, (name, price) in rows
        ],
    )
    assert rows_of(price_interval_coverage(spark, tables)) == [
        ("Alder", "Birch", 0.5, 2, 0.5, 0.0),
        *(("Alder", "Birch", level, 2, 1.0, 60.0) for level in (0.8, 0.95)),
        *(("Cedar", "Birch", level, 2, 0.5, 0.0) for level in (0.5, 0.8, 0.95)),
    ]


def test_price_intervals_handle_empty_training_set_and_empty_input(
    spark, tmp_path, empty_dir
):
    untrained_df = price_interval_coverage(
        spark, write_tables(tmp_path, ticket_offers=[offer(TESTING[0])])
    )
    assert (
        rows_of(untrained_df.select("n_test", "coverage", "mean_width"))
        == [(1, None, None)] * 3
    )
    assert price_interval_coverage(spark, empty_dir).isEmpty()


def test_regression_matches_exact_least_squares_fit(spark, data_dir, tmp_path):
    pdf = run_sql(data_dir, f"FROM ticket_offers WHERE {IS_ENCODABLE}").to_pandas()
    cuts = np.unique(
        np.sort(pdf.duration)[[math.ceil(i * len(pdf) / 10) - 1 for i in range(1, 10)]]
    )
    buckets = np.searchsorted(cuts, pdf.duration, side="right")
    features = pdf[list(CATEGORY_COLUMNS)].assign(bucket=buckets.astype(str))
    design_matrix = pd.get_dummies(features).to_numpy(float)
    is_train = md5_hex(pdf.id) < "c000"
    pdf["exact"] = (
        design_matrix @ np.linalg.lstsq(design_matrix[is_train], pdf.price[is_train])[0]
    )
    pdf["is_seen"] = features.apply(tuple, axis=1).isin(
        set(features[is_train].itertuples(index=False, name=None))
    )

    predictions = price_regression_job(spark, data_dir, tmp_path).toPandas()
    test_pdf = pdf[~is_train].merge(
        predictions, on=["id", "price"], how="outer", validate="m:1"
    )
    assert (
        len(test_pdf) == (~is_train).sum()
        and np.isfinite(test_pdf.predicted_price).all()
    )
    assert (test_pdf.predicted_price - test_pdf.exact)[
        test_pdf.is_seen
    ].abs().max() < 1e-4
    mae = (test_pdf.price - test_pdf.predicted_price).abs().mean()
    assert rows_of(OutputDir(spark, tmp_path).read(REGRESSION_ERROR)) == [
        (len(test_pdf), pytest.approx(mae))
    ]


def test_regression_handles_empty_training_set_and_zero_variance(spark, tmp_path):
    for train_ids, expected in (([], None), (TRAINING[:3], pytest.approx(0.1))):
        tables = write_tables(
            tmp_path,
            ticket_offers=[offer(id, price=0.1) for id in (TESTING[0], *train_ids)],
        )
        assert rows_of(price_regression_job(spark, tables)) == [
            (TESTING[0], 0.1, expected)
        ]


@pytest.mark.parametrize(
    ("new_price", "winner", "n_right_before"),
    [(80.0, "candidate", 0), (20.0, "current", 2)],
)
def test_candidate_is_promoted_only_if_more_accurate(
    spark, tmp_path, new_price, winner, n_right_before
):
    existing = [offer(id) for id in (*TRAINING[:2], TESTING[0], TESTING[0])]
    new_offers = [
        offer(id, origin="Cedar", price=new_price)
        for id in (*TRAINING[2:6], *TESTING[1:3])
    ]
    feed = [
        row | {"feed_seq": n}
        for n, row in enumerate([*new_offers, offer(TRAINING[0], price=None)])
    ]
    tables = write_tables(
        tmp_path / "in", ticket_offers=existing, offer_feed=feed, band_cuts=CUT_AT_50
    )
    expected = [
        ("candidate", 6, 2, 2, winner == "candidate"),
        ("current", 3, 2, n_right_before, winner == "current"),
    ]
    for _ in range(2):
        assert rows_of(retrain_and_promote_model(spark, tables, tmp_path)) == expected
    deployed_model = load_deployed_model(OutputDir(spark, tmp_path))
    predictions_df = deployed_model.predict(
        read_table(spark, tables, "offer_feed"), "feed_seq"
    )
    assert predictions_df.where("label = prediction").count() == len(new_offers)


def test_promotion_metrics_match_reference_naive_bayes(spark, data_dir):
    cuts = (
        pd.read_parquet(f"{data_dir}/band_cuts.parquet")
        .groupby("column_name")
        .cut.agg(sorted)
    )

    def load_bucketized_offers(query: str) -> pd.DataFrame:
        pdf = run_sql(
            data_dir, f"SELECT DISTINCT * FROM ({query}) WHERE {IS_ENCODABLE}"
        ).to_pandas()
        return pdf.assign(
            **{
                name: np.searchsorted(cuts[name], pdf[name], side="right")
                for name in cuts.index
            }
        )

    merged = load_bucketized_offers(MERGE_OFFER_FEED)
    is_test = (merged.outcome == "inserted") & (md5_hex(merged.id) >= "c000")
    expected = []
    features = [*CATEGORY_COLUMNS, "duration"]
    for name, train in (
        ("candidate", merged[~is_test]),
        ("current", load_bucketized_offers("FROM ticket_offers")),
    ):
        counts = (
            pd.get_dummies(train[features].astype(str)).groupby(train.price).sum() + 1
        )
        test = pd.get_dummies(merged[is_test][features].astype(str)).reindex(
            columns=counts.columns, fill_value=False
        )
        scores = test.astype(float) @ np.log(counts.T / counts.sum(axis=1)) + np.log(
            train.groupby("price").size() + 1
        )
        expected.append(
            (
                name,
                len(train),
                len(test),
                (scores.idxmax(axis=1) == merged.price[is_test]).sum(),
            )
        )
    assert (
        rows_of(retrain_and_promote_model(spark, data_dir).drop("deployed")) == expected
    )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (permutation_importance, 25),
        (export_model_predictions, 0),
        (predicted_price_error, 0),
        (retrain_and_promote_model, 2),
    ],
)
def test_reports_handle_empty_input(spark, empty_dir, job, n_rows):
    assert len(job(spark, empty_dir).collect()) == n_rows
