"""DuckDB reference queries for the exact profiling jobs."""

from fareband.plans.shared_sql import CATEGORIES, IS_PRICED
from fareband.schemas import RAW_OFFER


def _column_summary(position: int, column: str) -> str:
    numeric_expr = (
        f"{column}::DOUBLE"
        if column in ("duration", "price", "seats")
        else "NULL::DOUBLE"
    )
    return f"""
        SELECT '{column}' AS column_name, {position} AS column_no, count(*) AS n_rows,
               count(*) FILTER ({column} IS NULL) AS n_null,
               min({numeric_expr}) FILTER (isfinite({numeric_expr})) AS min_value,
               max({numeric_expr}) FILTER (isfinite({numeric_expr})) AS max_value
        FROM ticket_offers"""


RAW_COLUMN_SUMMARY = " UNION ALL ".join(
    _column_summary(*column) for column in enumerate(RAW_OFFER.names, 1)
)

ROUTE_PRICE_SUMMARY = f"""
SELECT {CATEGORIES}, len(prices) AS n, prices[1] AS min_price, prices[(len(prices) + 1) // 2] AS median_price,
       prices[-1] AS max_price, durations[(len(durations) + 1) // 2] AS median_duration
FROM (SELECT {CATEGORIES}, list(price ORDER BY price) AS prices,
             list(duration ORDER BY duration) FILTER (isfinite(duration)) AS durations
      FROM ticket_offers WHERE {IS_PRICED} GROUP BY ALL)"""
