"""DuckDB reference queries for the feature jobs."""

from fareband.plans.shared_sql import FEATURES, SLOTS, label_association, unpivot

STABLE_TRAIN_TEST_SPLIT = """
SELECT row_id, label, if(md5(row_id::VARCHAR) < 'c000', 'train', 'test') AS side_75,
       if(md5(row_id::VARCHAR) < 'b333', 'train', 'test') AS side_70
FROM coded_offers"""

ONE_HOT_FEATURE_VECTORS = f"""
WITH {SLOTS}
SELECT row_id, label, (SELECT count(*) FROM slots)::INT AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS set_slots
FROM coded_offers LEFT JOIN set_slots USING (row_id) GROUP BY row_id, label"""

_DENSE_VECTORS = f"""
    SELECT row_id, slot, column_name, code, (held = code)::INT AS value
    FROM {unpivot("coded_offers", FEATURES, "held")} JOIN slots USING (column_name)"""

CATEGORICAL_SLOT_DETECTION = f"""
WITH {SLOTS},
found AS (
    SELECT slot, column_name, code, list(DISTINCT value) AS taken, count(*) FILTER (value <> 0) AS n_nonzero
    FROM ({_DENSE_VECTORS}) WHERE column_name <> 'duration_buckets' GROUP BY ALL
    UNION ALL
    SELECT (SELECT count(*) FROM slots WHERE column_name <> 'duration_buckets')::INT, 'duration_buckets', NULL,
           coalesce(list(DISTINCT duration_buckets), []), count(*) FILTER (duration_buckets <> 0)
    FROM coded_offers)
SELECT slot, column_name, code, len(taken)::INT AS n_values, n_nonzero, len(taken) <= 4 AS is_categorical,
       if(is_categorical, list_sort(taken), NULL) AS categories
FROM found"""

FEATURE_LABEL_ASSOCIATION = f"FROM {label_association('coded_offers', FEATURES)}"
