"""DuckDB reference queries for the output of the streaming model jobs once all input is processed."""

from fareband.plans.shared_sql import (
    BAYES_PARAMETERS,
    BAYES_PREDICTIONS,
    CATEGORIES,
    FEATURES,
    SLOTS,
    saved_band,
    unpivot,
)

_TRAINING_ON_ALL = """
    model_slots AS (SELECT 0 AS model, slot FROM slots),
    training AS (SELECT 0 AS model, 1::DOUBLE AS smoothing, row_id, label FROM coded_offers)"""

STREAM_SCORE_OFFERS = f"""
WITH {SLOTS}, {_TRAINING_ON_ALL},
offers AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, {saved_band("duration")} AS bucket
    FROM offer_feed WHERE fare = 'Flexible'),
testing AS (SELECT 0 AS model, row_id FROM offers),
tested_slots AS (
    SELECT row_id, slot
    FROM (SELECT row_id, column_name || '_id' AS column_name, code
          FROM {unpivot("offers", CATEGORIES, "category")} JOIN code_book USING (column_name, category)
          UNION ALL SELECT row_id, 'duration_buckets', bucket FROM offers)
    JOIN slots USING (column_name, code)),
{BAYES_PARAMETERS}, {BAYES_PREDICTIONS}
SELECT feed_seq, id, prediction, confidence FROM verdicts JOIN offers USING (row_id)"""

STREAM_TRAIN_NAIVE_BAYES = f"""
WITH slots AS (
    SELECT column_name || '=' || code AS slot, column_name, code::INT AS code
    FROM (SELECT column_name, unnest(range(max(code))) AS code FROM code_book GROUP BY column_name
          UNION ALL SELECT 'duration_buckets', unnest(range(9)))),
set_slots AS (
    SELECT row_id, replace(column_name, '_id', '') || '=' || code AS slot
    FROM {unpivot("coded_offers", FEATURES, "code")}),
{_TRAINING_ON_ALL}, {BAYES_PARAMETERS}
SELECT label, column_name, code, log_theta, log_prior FROM thetas JOIN slots USING (slot)"""

STREAM_WEEKLY_MODEL_ACCURACY = """
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE - days_back AS first_day,
       count(*) AS n, avg((label = prediction)::INT) AS accuracy
FROM (SELECT DISTINCT *, unnest(range(7))::INT AS days_back FROM prediction_log)
WHERE label IS NOT NULL AND prediction IS NOT NULL AND scored_at IS NOT NULL
GROUP BY model_name, first_day"""
