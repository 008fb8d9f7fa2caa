"""DuckDB reference queries for the encoding and decoding jobs."""

from fareband.plans.shared_sql import (
    CATEGORIES,
    ENCODED,
    IS_CLEAN,
    IS_ENCODABLE,
    codes_or_unknown,
    dictionaries,
    encoded,
    saved_band,
)

CATEGORY_DICTIONARIES = f"""
WITH offers AS (FROM ticket_offers WHERE {IS_CLEAN}) SELECT * FROM {dictionaries("offers")}"""

LABEL_REINDEX = """
SELECT row_id, dense_rank() OVER (ORDER BY n DESC, label::VARCHAR)::INT - 1 AS indexed_label,
       label AS restored_label
FROM (SELECT *, count(*) OVER (PARTITION BY label) AS n FROM coded_offers)"""

_DECODED_CATEGORIES = ", ".join(
    f"(SELECT min(category) FROM code_book WHERE column_name = '{column}' AND code = {column}_id) AS {column}"
    for column in CATEGORIES.split(", ")
)

DECODE_CODED_OFFERS = f"""
SELECT row_id, {_DECODED_CATEGORIES},
       (SELECT cut FROM band_cuts WHERE column_name = 'price' AND cut_no = label) AS price_from,
       (SELECT cut FROM band_cuts WHERE column_name = 'price' AND cut_no = label + 1) AS price_below,
       (SELECT cut FROM band_cuts WHERE column_name = 'duration' AND cut_no = duration_buckets)
       AS duration_from,
       (SELECT cut FROM band_cuts WHERE column_name = 'duration' AND cut_no = duration_buckets + 1)
       AS duration_below
FROM coded_offers"""

ENCODE_FEED_WITH_SAVED_CODES = f"""
SELECT feed_seq, id, {codes_or_unknown("code_book")},
       if(price <> 0, {saved_band("price")}, NULL) AS label, {saved_band("duration")} AS duration_buckets
FROM offer_feed WHERE fare = 'Flexible'"""

ENCODE_TEST_ROWS_FROM_TRAINING = f"""
WITH training AS (FROM ticket_offers WHERE {IS_ENCODABLE} AND md5(id::VARCHAR) < 'c000'),
testing AS (FROM ticket_offers WHERE {IS_ENCODABLE} AND md5(id::VARCHAR) >= 'c000')
SELECT id, {ENCODED} FROM {encoded("testing", "training")}"""
