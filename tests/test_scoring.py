"""Tests for scoring raw offers with trained models."""

import pytest

from fareband.plans.scoring import predict_unpriced_offers, score_feed_with_saved_model
from fareband.plans.shared_sql import CATEGORIES, IS_ENCODABLE, band, price_cuts
from fareband.sources.outputs import MissingOutputError
from tests.support import offer, run_sql, write_tables

TRAINING = f"""
    offers AS (FROM ticket_offers WHERE {IS_ENCODABLE}), limits AS {price_cuts("offers")},
    training AS (SELECT *, {band("limits", "price")} AS label FROM offers)"""


def test_feed_is_scored_with_saved_decision_tree(spark, data_dir, tmp_path):
    scored = score_feed_with_saved_model(spark, data_dir, tmp_path / "out")
    query = f"""
        WITH {TRAINING}, feed AS (SELECT DISTINCT * FROM offer_feed WHERE fare = 'Flexible')
        SELECT *, if(isfinite(price) AND price <> 0, {band("limits", "price")}, NULL) AS true_label,
               prediction IN (SELECT label FROM training) AS is_trained,
               (SELECT mode(label) FROM training) AS commonest
        FROM feed FULL JOIN scored USING (feed_seq)"""
    rows = run_sql(data_dir, query, scored=scored).to_pandas()

    assert rows.feed_seq.is_unique and rows.id.notna().all() and rows.is_trained.all()
    assert rows.label.equals(rows.true_label)
    assert (
        rows.groupby(
            [*CATEGORIES.split(", "), "duration"], dropna=False
        ).prediction.nunique()
        == 1
    ).all()
    labelled = rows.dropna(subset="label")
    assert (labelled.prediction == labelled.label).mean() >= 2 * (
        labelled.commonest == labelled.label
    ).mean()

    unseen_offers = [
        offer(1, feed_seq=1),
        offer(2, feed_seq=2, origin=None, duration=None, price=0.0),
    ]
    feed_only_dir = write_tables(tmp_path / "next", offer_feed=unseen_offers)
    scored_unseen = score_feed_with_saved_model(
        spark, feed_only_dir, tmp_path / "out", reuse_model=True
    )
    assert [
        (row.label is None, row.prediction is None)
        for row in sorted(scored_unseen.collect())
    ] == [
        (False, False),
        (True, False),
    ]


def test_reuse_model_raises_without_saved_model(spark, data_dir, tmp_path):
    with pytest.raises(MissingOutputError, match="offer_model"):
        score_feed_with_saved_model(spark, data_dir, tmp_path, reuse_model=True)


def test_unpriced_offers_mostly_get_modal_band_of_matching_priced_offers(
    spark, data_dir
):
    query = f"""
        WITH {TRAINING},
        unpriced AS (
            SELECT DISTINCT id, {CATEGORIES}, duration FROM ticket_offers
            WHERE fare = 'Flexible' AND isfinite(duration) AND COLUMNS({CATEGORIES.split(", ")}) IS NOT NULL
              AND id NOT IN (SELECT id FROM offers)),
        twins AS (
            SELECT {CATEGORIES}, duration, list(label) AS usual
            FROM (SELECT {CATEGORIES}, duration, label FROM training GROUP BY {CATEGORIES}, duration, label
                  QUALIFY count(*) = max(count(*)) OVER (PARTITION BY {CATEGORIES}, duration))
            GROUP BY ALL)
        SELECT id, origin, prediction, list_contains(usual, prediction) AS is_usual
        FROM unpriced FULL JOIN predicted USING (id) LEFT JOIN twins USING ({CATEGORIES}, duration)"""
    rows = run_sql(
        data_dir, query, predicted=predict_unpriced_offers(spark, data_dir)
    ).to_pandas()
    assert (
        rows.id.is_unique
        and rows.origin.notna().all()
        and rows.prediction.notna().all()
    )
    assert rows.is_usual.dropna().mean() >= 0.75


@pytest.mark.parametrize("job", [score_feed_with_saved_model, predict_unpriced_offers])
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
