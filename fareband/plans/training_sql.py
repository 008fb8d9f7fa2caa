"""DuckDB SQL reference query for the only training job with a closed-form result."""

from fareband.plans.shared_sql import HOLDOUT_BAYES

NAIVE_BAYES_JOB = f"""
WITH {HOLDOUT_BAYES}
SELECT row_id, label, prediction, confidence FROM verdicts JOIN coded_offers USING (row_id)"""
