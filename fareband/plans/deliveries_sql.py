"""DuckDB reference queries for the results of applying the first delivery."""

from fareband.plans.shared_sql import CATEGORIES, IS_CLEAN, unpivot

MERGE_OFFER_FEED = """
SELECT * EXCLUDE (feed_seq),
       CASE WHEN id NOT IN (SELECT id FROM ticket_offers) THEN 'inserted'
            WHEN feed_seq IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM (FROM ticket_offers UNION ALL BY NAME FROM offer_feed)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_date DESC NULLS LAST, feed_seq DESC NULLS LAST) = 1"""

MERGE_COLUMN_COUNTS = f"""
WITH states AS (
    SELECT DISTINCT *, 'before' AS state FROM ticket_offers
    UNION ALL BY NAME SELECT *, 'after' AS state FROM ({MERGE_OFFER_FEED})),
counted AS (FROM states WHERE {IS_CLEAN})
SELECT column_name, category,
       count(*) FILTER (state = 'before') AS n_before, count(*) FILTER (state = 'after') AS n_after
FROM {unpivot("counted", CATEGORIES, "category")} GROUP BY column_name, category"""

EXTEND_CODE_BOOK = f"""
WITH delivered AS (FROM offer_feed WHERE {IS_CLEAN}),
seen AS (
    SELECT column_name, category, count(*) AS n
    FROM {unpivot("delivered", CATEGORIES, "category")} WHERE category IS NOT NULL GROUP BY ALL)
SELECT column_name, category,
       coalesce(code_book.code,
                coalesce(max(code_book.code) OVER (PARTITION BY column_name), -1)
                + row_number() OVER (PARTITION BY column_name, code_book.code ORDER BY n DESC, category))::INT
       AS code,
       code_book.code IS NULL AS is_new, coalesce(n, 0) AS n_feed
FROM code_book FULL JOIN seen USING (column_name, category)"""
