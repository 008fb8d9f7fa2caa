"""Expected results of the timing jobs, as DuckDB SQL reference queries."""

from fareband.plans.shared_sql import (
    CATEGORIES,
    IS_PRICED,
    MEDIAN_PRICE,
    label_association,
    saved_band,
)

_OFFERS = f"""
    offers AS MATERIALIZED (
        SELECT *, {saved_band("price")} AS label, make_timestamp(epoch_us(departure)) AS utc_departure,
               make_timestamp(epoch_us(insert_date))::DATE AS day,
               floor((epoch_us(departure) - epoch_us(insert_date)) / 604800e6)::INT AS weeks_ahead
        FROM ticket_offers
        WHERE {IS_PRICED} AND origin IS NOT NULL AND destination IS NOT NULL
          AND departure IS NOT NULL AND insert_date IS NOT NULL)"""

_JOURNEY = f"company, {CATEGORIES}, departure"

BOOKING_CURVE = f"""
WITH {_OFFERS}
SELECT origin, destination, weeks_ahead, count(*) AS n, min(price) AS min_price, {MEDIAN_PRICE} AS median_price,
       max(price) AS max_price
FROM offers GROUP BY origin, destination, weeks_ahead"""

JOURNEY_PRICE_MOVES = f"""
WITH {_OFFERS},
closing AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {_JOURNEY}) AS journey FROM offers
    QUALIFY row_number() OVER (PARTITION BY {_JOURNEY}, day ORDER BY insert_date DESC, id DESC) = 1)
SELECT seen.origin, seen.destination, count(DISTINCT seen.journey) AS n_journeys, count(earlier.id) AS n_steps,
       count(*) FILTER (seen.price > earlier.price) AS n_rises, count(*) FILTER (seen.price < earlier.price) AS n_falls,
       count(*) FILTER (seen.label <> earlier.label) AS n_band_changes
FROM closing seen ASOF LEFT JOIN closing earlier ON seen.journey = earlier.journey AND seen.day > earlier.day
GROUP BY seen.origin, seen.destination"""

TIME_LABEL_ASSOCIATION = f"""
WITH {_OFFERS},
times AS (
    SELECT label, hour(utc_departure) AS departure_hour, isodow(utc_departure) AS departure_weekday,
           month(utc_departure) AS departure_month, weeks_ahead
    FROM offers)
FROM {label_association("times", "departure_hour, departure_weekday, departure_month, weeks_ahead")}"""
