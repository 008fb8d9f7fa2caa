"""DuckDB reference queries for the naive Bayes inspection jobs."""

from fareband.plans.shared_sql import HOLDOUT_BAYES

NAIVE_BAYES_PARAMETERS = f"""
WITH {HOLDOUT_BAYES}
SELECT label, column_name, code, k, log_theta, log_prior FROM thetas JOIN slots USING (slot)"""

EXPORT_BAND_PROBABILITIES = f"""
WITH {HOLDOUT_BAYES}
SELECT row_id, band, label, probability FROM chances JOIN coded_offers USING (row_id)"""
