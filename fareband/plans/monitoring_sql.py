"""DuckDB reference queries for the monitoring jobs."""

_ENTRIES = "(SELECT DISTINCT * FROM prediction_log)"
_SCORED = f"(FROM {_ENTRIES} WHERE label IS NOT NULL AND prediction IS NOT NULL)"
_WITH_PROBABILITIES = f"""(
    FROM {_SCORED} WHERE label BETWEEN 0 AND 14 AND len(probability) = 15
    AND len([p FOR p IN probability IF p BETWEEN 0 AND 1]) = 15)"""
_LATEST = """(
    FROM prediction_log WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, model_name ORDER BY log_id DESC) = 1)"""

LOGGED_MODEL_ACCURACY = f"""
SELECT model_name, count(*) FILTER (label = prediction) AS n_right,
       count(*) FILTER (label <> prediction) AS n_wrong, count(*) - n_right - n_wrong AS n_unscored,
       n_right / nullif(n_right + n_wrong, 0) AS accuracy
FROM {_ENTRIES} GROUP BY model_name"""

BAND_CONFUSION_MATRIX = f"""
SELECT model_name, label, prediction, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, label) AS share_of_label
FROM {_SCORED} GROUP BY model_name, label, prediction"""

BAND_PRECISION_RECALL = f"""
SELECT model_name, band, count(*) FILTER (label = band) AS n_true,
       count(*) FILTER (prediction = band) AS n_predicted,
       count(*) FILTER (label = prediction) / nullif(n_predicted, 0) AS band_precision,
       count(*) FILTER (label = prediction) / nullif(n_true, 0) AS band_recall,
       2 * count(*) FILTER (label = prediction) / (n_true + n_predicted) AS f1,
       avg(abs(prediction - label)) FILTER (label = band) AS mean_bands_off
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS band FROM {_SCORED}) GROUP BY model_name, band"""

PROBABILITY_CALIBRATION = f"""
SELECT model_name, least(9, floor(10 * list_max(probability)))::INT AS bin_no, count(*) AS n,
       avg(list_max(probability)) AS mean_confidence, avg((label = prediction)::INT) AS accuracy,
       avg(-ln(greatest(probability[label + 1], 1e-15))) AS log_loss
FROM {_WITH_PROBABILITIES} GROUP BY model_name, bin_no"""

# Compute AUC from the rank sum, as in the Mann-Whitney U test.
BAND_ROC_AREAS = f"""
SELECT model_name, band, count(*) FILTER (label = band) AS n_true, count(*) - n_true AS n_other,
       (sum(mid_rank) FILTER (label = band) - n_true * (n_true + 1) / 2) / nullif(n_true * n_other, 0) AS roc_area
FROM (SELECT *, rank() OVER (PARTITION BY model_name, band ORDER BY chance)
                + (count(*) OVER (PARTITION BY model_name, band, chance) - 1) / 2 AS mid_rank
      FROM (SELECT model_name, label, unnest(range(15))::INT AS band, unnest(probability) AS chance
            FROM {_WITH_PROBABILITIES}))
GROUP BY model_name, band"""

WORST_PREDICTED_ROUTES = f"""
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY n_wrong DESC, origin, destination)::INT AS place,
       origin, destination, n, n_wrong, (n - n_wrong) / n AS accuracy
FROM (SELECT model_name, origin, destination, count(*) AS n, count(*) FILTER (label <> prediction) AS n_wrong
      FROM {_SCORED} WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL)
WHERE n_wrong > 0 QUALIFY place <= 10"""

MAJORITY_VOTE_BANDS = f"""
SELECT case_id, first(prediction ORDER BY votes DESC, prediction) AS prediction,
       max(votes)::INT AS n_votes, count(*)::INT AS n_models
FROM (SELECT *, count(*) OVER (PARTITION BY case_id, prediction) AS votes FROM {_LATEST}) GROUP BY case_id"""

MODEL_AGREEMENT = f"""
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
       count(*) FILTER (a.prediction = b.prediction) AS n_same,
       count(*) FILTER (a.prediction = a.label AND b.prediction <> b.label) AS only_a_right,
       count(*) FILTER (a.prediction <> a.label AND b.prediction = b.label) AS only_b_right
FROM {_LATEST} a JOIN {_LATEST} b ON a.case_id = b.case_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""
