"""DuckDB reference queries for the data quality jobs."""

from fareband.plans.shared_sql import (
    CATEGORIES,
    IS_CLEAN,
    IS_ENCODABLE,
    MEDIAN_PRICE,
    unpivot,
)

CATEGORY_SPELLING_VARIANTS = f"""
WITH offers AS (FROM ticket_offers WHERE {IS_CLEAN})
SELECT column_name, category, count(*) AS n, first(category) OVER same_name AS usual_spelling,
       first(count(*)) OVER same_name AS n_usual
FROM {unpivot("offers", CATEGORIES, "category")} WHERE category IS NOT NULL GROUP BY column_name, category
WINDOW same_name AS (PARTITION BY column_name, lower(strip_accents(trim(category))) ORDER BY count(*) DESC, category)
QUALIFY category <> usual_spelling"""

IMPLAUSIBLE_OFFERS = f"""
WITH offers AS (
    SELECT *, (epoch_us(arrival) - epoch_us(departure)) / 3600e6 AS scheduled FROM ticket_offers WHERE {IS_ENCODABLE}),
medians AS (SELECT {CATEGORIES}, {MEDIAN_PRICE} AS median_price FROM offers GROUP BY {CATEGORIES})
SELECT id,
       concat_ws(',', if(price < 0, 'negative_price', NULL),
                 if(median_price > 0 AND price > 5 * median_price, 'high_price', NULL),
                 CASE WHEN scheduled < 0 THEN 'arrival_before_departure'
                      WHEN abs(duration - scheduled) > 0.1 THEN 'duration_off_timetable' END) AS doubts,
       price, median_price, count(*) AS n_rows
FROM offers JOIN medians USING ({CATEGORIES}) WHERE doubts <> '' GROUP BY ALL"""
