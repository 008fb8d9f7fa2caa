"""DuckDB reference queries for the exact banding jobs."""

from fareband.plans.shared_sql import (
    CATEGORIES,
    IS_CLEAN,
    IS_ENCODABLE,
    IS_PRICED,
    IS_SAMPLED,
    band,
    price_cuts,
    quantiles,
    saved_band,
    unpivot,
)

_LABELLED_CTES = f"""
    offers AS (FROM ticket_offers WHERE {IS_ENCODABLE}), limits AS {price_cuts("offers")},
    labelled AS (SELECT *, {band("limits", "price")} AS label FROM offers)"""

QUANTILE_CUTS = f"""
WITH offers AS (FROM ticket_offers WHERE {IS_ENCODABLE})
SELECT 'price' AS column_name, cut_no, value AS quantile_value, cut FROM {price_cuts("offers")}
UNION ALL
SELECT 'duration', cut_no, value, nullif(value, lag(value) OVER (ORDER BY cut_no))
FROM {quantiles("offers", "duration", 10)}"""

PRICE_HISTOGRAM = f"""
WITH prices AS (
    SELECT price, if(min(price) OVER () = max(price) OVER (), 0.5, 0)::DOUBLE AS margin,
           min(price) OVER () - margin AS lo, max(price) OVER () + margin AS hi
    FROM ticket_offers WHERE {IS_PRICED}),
binned AS (SELECT price, least(49, floor((price - lo) / (hi - lo) * 50)) AS bin FROM prices),
marks AS {quantiles("binned", "price", 15)}
SELECT bin_no, lo + (hi - lo) * bin_no / 50 AS bin_low, lo + (hi - lo) * (bin_no + 1) / 50 AS bin_high,
       (SELECT count(*) FROM binned WHERE bin = bin_no) AS n,
       (SELECT count(*) FROM marks WHERE bin = bin_no)::INT AS n_marks
FROM (SELECT lo, hi, unnest(range(50))::INT AS bin_no FROM (SELECT DISTINCT lo, hi FROM prices))"""

PRICE_BAND_PROFILE = f"""
WITH {_LABELLED_CTES}
SELECT label::INT AS label, count(price) AS n,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM range(15) bands(label) LEFT JOIN labelled USING (label) GROUP BY label"""

PRICE_BANDS_PER_FARE = f"""
WITH offers AS (
    FROM ticket_offers WHERE fare IS NOT NULL AND vehicle_class IS NOT NULL AND isfinite(price) AND price <> 0),
limits AS (SELECT DISTINCT fare, value AS cut FROM {quantiles("offers", "price", 15, "fare")})
SELECT fare, label, count(*) AS n, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, {band("(FROM limits WHERE limits.fare = offers.fare)", "price")} AS label FROM offers)
GROUP BY fare, label"""

CATEGORY_BAND_COUNTS = f"""
WITH {_LABELLED_CTES}
SELECT column_name, category, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name, category) AS share
FROM {unpivot("labelled", CATEGORIES, "category")} GROUP BY column_name, category, label"""

SAMPLE_CUT_ACCURACY = f"""
WITH offers AS (FROM ticket_offers WHERE {IS_PRICED}), sampled AS (FROM offers WHERE {IS_SAMPLED})
SELECT cut_no, whole.value AS full_cut, part.value AS sample_cut,
       if(part.value IS NULL, NULL,
          (SELECT count(*) FROM offers WHERE (offers.price < whole.value) <> (offers.price < part.value)))
       AS n_between
FROM {quantiles("offers", "price", 15)} whole LEFT JOIN {quantiles("sampled", "price", 15)} part USING (cut_no)"""

BAND_DRIFT = f"""
WITH offers AS (FROM (FROM ticket_offers UNION ALL BY NAME FROM offer_feed) WHERE {IS_CLEAN}),
banded AS (
    SELECT id, feed_seq, 'price' AS column_name, {saved_band("price")} AS band FROM offers
    UNION ALL SELECT id, feed_seq, 'duration', {saved_band("duration")} FROM offers),
bands AS (
    SELECT column_name, unnest(range(count(cut) + 1))::INT AS band
    FROM (VALUES ('price'), ('duration')) names(column_name) LEFT JOIN band_cuts USING (column_name)
    GROUP BY column_name)
SELECT *, n_stored / nullif(sum(n_stored) OVER (PARTITION BY column_name), 0) AS share_stored,
       n_feed / nullif(sum(n_feed) OVER (PARTITION BY column_name), 0) AS share_feed
FROM (SELECT column_name, band, count(id) - count(feed_seq) AS n_stored, count(feed_seq) AS n_feed
      FROM bands LEFT JOIN banded USING (column_name, band) GROUP BY column_name, band)"""
