"""DuckDB SQL reference queries for the validation jobs with closed-form results."""

from fareband.plans.shared_sql import (
    BAYES_PARAMETERS,
    BAYES_PREDICTIONS,
    CATEGORIES,
    FEATURES,
    IS_PRICED,
    SLOTS,
    saved_band,
    unpivot,
)


def _majority_labels(keys: str) -> str:
    return f"""(
        SELECT {keys}, first(label ORDER BY n DESC, label) AS guess
        FROM (SELECT {keys}, label, count(*) AS n FROM training GROUP BY ALL) GROUP BY ALL)"""


def _baseline(name: str, keys: str) -> str:
    return f"""
        SELECT '{name}' AS baseline, count(*) AS n_test,
               count(*) FILTER (label = coalesce(guess, (SELECT guess FROM {_majority_labels("everyone")}))) AS n_correct
        FROM testing LEFT JOIN {_majority_labels(keys)} USING ({keys})"""


BASELINE_ACCURACY = f"""
WITH training AS (SELECT *, true AS everyone FROM coded_offers WHERE md5(row_id::VARCHAR) < 'c000'),
testing AS (SELECT *, true AS everyone FROM coded_offers WHERE md5(row_id::VARCHAR) >= 'c000')
SELECT *, n_correct / nullif(n_test, 0) AS accuracy
FROM ({_baseline("majority", "everyone")}
      UNION ALL {_baseline("route", "origin_id, destination_id")}
      UNION ALL {_baseline("all_codes", FEATURES)})"""

NAIVE_BAYES_CROSS_VALIDATION = f"""
WITH {SLOTS},
models AS (SELECT model, [0.1, 1, 10][model % 3 + 1]::DOUBLE AS smoothing, (model // 3)::INT AS fold
           FROM range(12) numbers(model)),
folded AS (SELECT *, ('0x' || md5(row_id::VARCHAR)[1])::INT // 4 AS own_fold FROM coded_offers),
model_slots AS (SELECT unnest(range(12)) AS model, slot FROM slots),
training AS (SELECT model, smoothing, row_id, label FROM models JOIN folded ON own_fold <> fold),
testing AS (SELECT model, row_id FROM models JOIN folded ON own_fold = fold),
tested_slots AS (FROM set_slots), {BAYES_PARAMETERS}, {BAYES_PREDICTIONS}
SELECT smoothing, fold, count(row_id) AS n_test, count(*) FILTER (prediction = label) AS n_correct,
       n_correct / nullif(n_test, 0) AS accuracy
FROM models LEFT JOIN verdicts USING (model) LEFT JOIN coded_offers USING (row_id) GROUP BY smoothing, fold"""

# Each model id is a bitmask of the feature columns that the model uses.
FORWARD_FEATURE_SELECTION = f"""
WITH RECURSIVE {SLOTS},
bits AS (SELECT unnest(string_split('{FEATURES}', ', ')) AS column_name, unnest([1, 2, 4, 8, 16]) AS bit),
model_slots AS (SELECT model, slot FROM slots JOIN bits USING (column_name)
                JOIN range(1, 32) numbers(model) ON model & bit <> 0),
training AS (SELECT unnest(range(1, 32)) AS model, 1::DOUBLE AS smoothing, row_id, label
             FROM coded_offers WHERE md5(row_id::VARCHAR) < 'c000'),
testing AS (SELECT unnest(range(1, 32)) AS model, row_id FROM coded_offers WHERE md5(row_id::VARCHAR) >= 'c000'),
tested_slots AS (FROM set_slots), {BAYES_PARAMETERS}, {BAYES_PREDICTIONS},
results AS MATERIALIZED (
    SELECT model, count(row_id) AS n_test, count(*) FILTER (prediction = label) AS n_correct
    FROM range(1, 32) numbers(model) LEFT JOIN verdicts USING (model) LEFT JOIN coded_offers USING (row_id)
    GROUP BY model),
best_next AS (
    SELECT model - bit AS previous, model, column_name FROM results JOIN bits ON model & bit <> 0
    QUALIFY row_number() OVER (PARTITION BY model - bit ORDER BY n_correct DESC, bit) = 1),
chosen AS (
    SELECT 1 AS round_no, model, column_name FROM best_next WHERE previous = 0
    UNION ALL
    SELECT round_no + 1, best_next.model, best_next.column_name FROM chosen JOIN best_next ON previous = chosen.model)
SELECT round_no, column_name, n_correct, n_correct / nullif(n_test, 0) AS accuracy
FROM chosen JOIN results USING (model)"""

MONTHLY_BACKTEST = f"""
WITH offers AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, {CATEGORIES}, {saved_band("price")} AS label,
           {saved_band("duration")} AS bucket,
           date_trunc('month', make_timestamp(epoch_us(insert_date)))::DATE AS month
    FROM ticket_offers WHERE {IS_PRICED} AND isfinite(duration) AND insert_date IS NOT NULL),
slots AS (
    SELECT column_name || '=' || category AS slot FROM code_book
    UNION ALL SELECT unnest(range(count(*) + 1))::VARCHAR FROM band_cuts WHERE column_name = 'duration'),
set_slots AS (
    SELECT row_id, column_name || '=' || category AS slot FROM {unpivot("offers", CATEGORIES, "category")}
    UNION ALL SELECT row_id, bucket::VARCHAR FROM offers),
models AS (SELECT DISTINCT month AS model FROM offers WHERE month > (SELECT min(month) FROM offers)),
model_slots AS (SELECT model, unnest((SELECT list(slot) FROM slots)) AS slot FROM models),
training AS (SELECT model, 1::DOUBLE AS smoothing, row_id, label FROM models JOIN offers ON month < model),
testing AS (SELECT model, row_id FROM models JOIN offers ON month = model),
tested_slots AS (FROM set_slots), {BAYES_PARAMETERS}, {BAYES_PREDICTIONS}
SELECT model AS test_month, (SELECT count(*) FROM offers earlier WHERE earlier.month < model) AS n_train,
       count(*) AS n_test, avg((prediction = label)::INT) AS accuracy
FROM verdicts JOIN offers USING (row_id) GROUP BY model"""

SAMPLE_SIZE_SWEEP = f"""
WITH {SLOTS},
models AS (SELECT unnest([0.01, 0.05, 0.25, 1])::DOUBLE AS model, unnest(['028f', '0ccd', '4000', 'g']) AS bound),
model_slots AS (SELECT unnest((SELECT list(model) FROM models)) AS model, slot FROM slots),
training AS MATERIALIZED (
    SELECT *, 1::DOUBLE AS smoothing FROM coded_offers JOIN models ON md5(row_id::VARCHAR)[5:8] < bound
    WHERE md5(row_id::VARCHAR) < 'c000'),
testing AS (
    SELECT unnest((SELECT list(model) FROM models)) AS model, row_id
    FROM coded_offers WHERE md5(row_id::VARCHAR) >= 'c000'),
tested_slots AS (FROM set_slots), {BAYES_PARAMETERS}, {BAYES_PREDICTIONS}
SELECT models.model AS share, (SELECT count(*) FROM training WHERE training.model = models.model) AS n_train,
       count(row_id) AS n_test, count(*) FILTER (prediction = label) / nullif(count(row_id), 0) AS accuracy,
       count(is_covered) / nullif(count(row_id), 0) AS coverage
FROM models LEFT JOIN verdicts USING (model) LEFT JOIN coded_offers USING (row_id)
LEFT JOIN (SELECT DISTINCT model, {FEATURES}, true AS is_covered FROM training) USING (model, {FEATURES})
GROUP BY models.model"""
