"""DuckDB reference queries for the cleaning jobs."""

from fareband.plans.shared_sql import IS_CLEAN, IS_SAMPLED, OFFER_COLUMNS_SQL

CLEAN_OFFERS = f"SELECT {OFFER_COLUMNS_SQL} FROM ticket_offers WHERE {IS_CLEAN}"

CLEANING_FUNNEL = """
SELECT company,
       CASE WHEN vehicle_class IS NULL THEN 'null_class' WHEN price IS NULL THEN 'null_price'
            WHEN price = 0 THEN 'zero_price' WHEN fare IS NULL THEN 'null_fare'
            WHEN fare <> 'Flexible' THEN 'other_fare' ELSE 'kept' END AS outcome,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM ticket_offers GROUP BY company, outcome"""

OFFERS_SORTED_BY_PRICE = f"""
SELECT row_number() OVER (ORDER BY price, id) - 1 AS sort_position, id, {OFFER_COLUMNS_SQL}
FROM ticket_offers WHERE {IS_CLEAN}"""

CHEAPEST_OFFERS_PREVIEW = f"""
SELECT sort_position::INT + 1 AS place, id, {OFFER_COLUMNS_SQL} FROM ({OFFERS_SORTED_BY_PRICE}) WHERE sort_position < 10"""

STABLE_OFFER_SAMPLE = f"SELECT id, {OFFER_COLUMNS_SQL} FROM ticket_offers WHERE {IS_CLEAN} AND {IS_SAMPLED}"

VALIDATE_BEFORE_ENCODING = f"""
SELECT id,
       concat_ws(',', if(origin IS NULL, 'origin', NULL), if(destination IS NULL, 'destination', NULL),
                 if(isfinite(duration), NULL, 'duration'), if(vehicle_type IS NULL, 'vehicle_type', NULL),
                 if(isfinite(price), NULL, 'price')) AS faults,
       count(*) AS n_rows
FROM ticket_offers WHERE {IS_CLEAN} AND faults <> '' GROUP BY id, faults"""
