"""DuckDB reference queries for the preparation stages."""

from fareband.plans.shared_sql import (
    ENCODED,
    IS_CLEAN,
    IS_ENCODABLE,
    IS_SAMPLED,
    OFFER_COLUMNS_SQL,
    encoded,
)

# Maps each offer column to its typed value column in the counts table.
_VALUE_COLUMNS = {
    "origin": "text_value",
    "destination": "text_value",
    "departure": "time_value",
    "arrival": "time_value",
    "duration": "number_value",
    "vehicle_type": "text_value",
    "vehicle_class": "text_value",
    "price": "number_value",
}

_COUNTS = " UNION ALL BY NAME ".join(
    f"""SELECT '{column}' AS column_name, {column} AS {value_column}, count(*) AS n,
               row_number() OVER (ORDER BY count(*) DESC, {column} NULLS FIRST) - 1 AS id
        FROM ticket_offers WHERE {IS_CLEAN} GROUP BY {column}"""
    for column, value_column in _VALUE_COLUMNS.items()
)

PROFILE_COLUMN_COUNTS = (
    f"SELECT column_name, text_value, time_value, number_value, id, n FROM ({_COUNTS})"
)

ENCODE_TRAINING_TABLE = f"""
WITH offers AS (FROM ticket_offers WHERE {IS_ENCODABLE})
SELECT {OFFER_COLUMNS_SQL}, {ENCODED} FROM {encoded("offers", "offers")}"""


def _correlations(table: str) -> str:
    columns = ENCODED.split(", ")
    pairwise_sql = " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, corr({a}, {b}) AS raw FROM {table}"
        for a in columns
        for b in columns
    )
    return f"""(
        SELECT column_a, column_b, n_rows,
               CASE WHEN column_a = column_b THEN 1 WHEN abs(raw) < 1e-9 THEN 0 WHEN isfinite(raw) THEN raw END AS r
        FROM ({pairwise_sql}))"""


FEATURE_CORRELATION_MATRIX = f"""
SELECT column_a, column_b, r, round(r, 3) AS r_rounded FROM {_correlations("coded_offers")}"""

PREPARE_ALL_STAGES = f"""
WITH offers AS (FROM ticket_offers WHERE {IS_ENCODABLE} AND {IS_SAMPLED}),
training_table AS MATERIALIZED {encoded("offers", "offers")}
SELECT * FROM {_correlations("training_table")}"""
