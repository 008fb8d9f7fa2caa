"""DuckDB reference queries for the output of the streaming offer jobs once all input is processed."""

from fareband.plans.shared_sql import (
    CATEGORIES,
    IS_CLEAN,
    IS_PRICED,
    OFFER_COLUMNS_SQL,
    saved_band,
    unpivot,
)

STREAM_CATEGORY_COUNTS = f"""
WITH offers AS (FROM ticket_offers WHERE {IS_CLEAN})
SELECT column_name, category, count(*) AS n, min(insert_date) AS first_seen, max(insert_date) AS last_seen
FROM {unpivot("offers", CATEGORIES, "category")} GROUP BY column_name, category"""

STREAM_DAILY_BAND_COUNTS = f"""
SELECT scrape_day, label, count(*) AS n, min(price) AS min_price, max(price) AS max_price
FROM (SELECT make_timestamp(epoch_us(insert_date))::DATE AS scrape_day, {saved_band("price")} AS label, price
      FROM ticket_offers WHERE {IS_PRICED} AND insert_date IS NOT NULL)
GROUP BY scrape_day, label"""

STREAM_UPSERT_CLEAN_OFFERS = f"""
SELECT id, feed_seq, {OFFER_COLUMNS_SQL}
FROM (FROM offer_feed
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_date DESC NULLS LAST, feed_seq DESC) = 1)
WHERE {IS_CLEAN}"""
