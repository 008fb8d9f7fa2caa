"""Parts that several of the DuckDB statements share.

The statements work row by row from the definitions and share no code with the jobs, so that
agreement between the two means something. They expect the input tables as views.
"""

OFFER_COLUMNS_SQL = "origin, destination, departure, arrival, duration, vehicle_type, vehicle_class, price"
CATEGORIES = "origin, destination, vehicle_type, vehicle_class"
FEATURES = (
    "origin_id, destination_id, vehicle_type_id, vehicle_class_id, duration_buckets"
)
ENCODED = "origin_id, destination_id, vehicle_type_id, vehicle_class_id, label, duration_buckets"

IS_CLEAN = "fare = 'Flexible' AND vehicle_class IS NOT NULL AND price <> 0"
IS_PRICED = f"{IS_CLEAN} AND isfinite(price)"
IS_ENCODABLE = f"""{IS_PRICED} AND isfinite(duration)
    AND origin IS NOT NULL AND destination IS NOT NULL AND vehicle_type IS NOT NULL"""
IS_SAMPLED = "md5(id::VARCHAR) < '0ccd'"

MEDIAN_PRICE = "list(price ORDER BY price)[(count(*) + 1) // 2]"


def unpivot(table: str, columns: str, value: str) -> str:
    """A relation with one row per row and column: ``column_name`` and the value, null or not."""
    return (
        f"(FROM {table} UNPIVOT INCLUDE NULLS ({value} FOR column_name IN ({columns})))"
    )


def quantiles(table: str, column: str, bands: int, keys: str = "NULL") -> str:
    """A relation of the rows at the ranks of the cuts, with ``cut_no`` and ``value``."""
    return f"""(
        SELECT ranked.*, cut_no::INT AS cut_no, {column} AS value
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {column}) AS place,
                     count(*) OVER (PARTITION BY {keys}) AS size
              FROM {table}) ranked
        JOIN range(1, {bands}) cuts(cut_no) ON place = (cut_no * size + {bands} - 1) // {bands})"""


def price_cuts(table: str) -> str:
    """A relation of ``cut_no``, ``value`` and ``cut``, which is raised until it equals no earlier cut."""
    return f"""(
        WITH RECURSIVE wanted AS (SELECT list(value ORDER BY cut_no) AS q FROM {quantiles(table, "price", 15)}),
        walk(done, candidate) AS (
            SELECT []::DOUBLE[], q[1] FROM wanted
            UNION ALL
            SELECT if(list_contains(done, candidate), done, list_append(done, candidate)),
                   if(list_contains(done, candidate), candidate + 0.0001::DOUBLE, q[len(done) + 2])
            FROM walk JOIN wanted ON candidate IS NOT NULL)
        SELECT unnest(range(1, 15))::INT AS cut_no, unnest(q) AS value, unnest(done) AS cut
        FROM walk JOIN wanted ON len(done) = 14)"""


def band(cuts: str, value: str) -> str:
    """The number of cuts at or below a value."""
    return f"(SELECT count(*) FROM {cuts} WHERE cut <= {value})::INT"


def saved_band(column: str) -> str:
    """The band of a finite value by the table ``band_cuts``."""
    cuts = f"(FROM band_cuts WHERE column_name = '{column}')"
    return f"if(isfinite({column}), {band(cuts, column)}, NULL)"


def dictionaries(table: str) -> str:
    """A relation of ``column_name``, ``category``, ``code`` and ``n``."""
    return f"""(
        SELECT column_name, category,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT - 1 AS code,
               count(*) AS n
        FROM {unpivot(table, CATEGORIES, "category")} WHERE category IS NOT NULL
        GROUP BY column_name, category)"""


def codes_or_unknown(book: str) -> str:
    """The four code columns; unknown text gets the code after the column's largest."""
    return ", ".join(
        f"""coalesce((SELECT code FROM {book} WHERE column_name = '{column}' AND category = {column}),
                     (SELECT max(code) + 1 FROM {book} WHERE column_name = '{column}'), 0) AS {column}_id"""
        for column in CATEGORIES.split(", ")
    )


def encoded(table: str, fitted_on: str) -> str:
    """A relation of one table's offers, with codes and bands fitted on another."""
    return f"""(
        WITH book AS {dictionaries(fitted_on)}, price_limits AS {price_cuts(fitted_on)},
        duration_limits AS (SELECT DISTINCT value AS cut FROM {quantiles(fitted_on, "duration", 10)})
        SELECT *, {codes_or_unknown("book")}, {band("price_limits", "price")} AS label,
               {band("duration_limits", "duration")} AS duration_buckets
        FROM {table})"""


def label_association(table: str, columns: str) -> str:
    """A relation of ``column_name``, ``chi_square``, ``dof`` and ``cramers_v``, from all cells, empty or not."""
    return f"""(
        WITH pairs AS {unpivot(table, columns, "code")},
        cells AS (
            SELECT column_name, code, label, size, coalesce(n, 0) AS observed, code_rows * label_rows / size AS expected
            FROM (SELECT column_name, count(*) AS size FROM pairs GROUP BY ALL)
            JOIN (SELECT column_name, code, count(*) AS code_rows FROM pairs GROUP BY ALL) USING (column_name)
            JOIN (SELECT column_name, label, count(*) AS label_rows FROM pairs GROUP BY ALL) USING (column_name)
            LEFT JOIN (SELECT column_name, code, label, count(*) AS n FROM pairs GROUP BY ALL)
            USING (column_name, code, label))
        SELECT column_name, sum((observed - expected) ^ 2 / expected) AS chi_square,
               (count(DISTINCT code) - 1) * (count(DISTINCT label) - 1) AS dof,
               sqrt(chi_square / (size * nullif(least(count(DISTINCT code), count(DISTINCT label)) - 1, 0)))
                   AS cramers_v
        FROM cells GROUP BY column_name, size)"""


# Every slot of the coded offers, and each row's codes as far as they set one.
SLOTS = f"""
    slots AS (
        SELECT row_number() OVER (ORDER BY strpos('{FEATURES}', column_name), code)::INT - 1 AS slot, *
        FROM (SELECT column_name, unnest(range(max(code)))::INT AS code
              FROM {unpivot("coded_offers", FEATURES, "code")} GROUP BY column_name)),
    set_slots AS (
        SELECT row_id, column_name, code, slot
        FROM {unpivot("coded_offers", FEATURES, "code")} JOIN slots USING (column_name, code))"""

# Naive Bayes for any number of models. It needs the relations model_slots(model, slot),
# training(model, smoothing, row_id, label) and set_slots(row_id, slot).
BAYES_PARAMETERS = """
    priors AS (
        SELECT model, smoothing, label,
               ln((count(*) + smoothing) / sum(count(*) + smoothing) OVER (PARTITION BY model)) AS log_prior
        FROM training GROUP BY model, smoothing, label),
    slot_counts AS (SELECT model, label, slot, count(*) AS k FROM training JOIN set_slots USING (row_id) GROUP BY ALL),
    thetas AS (
        SELECT model, label, slot, coalesce(k, 0) AS k, log_prior,
               ln((coalesce(k, 0) + smoothing)
                  / sum(coalesce(k, 0) + smoothing) OVER (PARTITION BY model, label)) AS log_theta
        FROM priors JOIN model_slots USING (model) LEFT JOIN slot_counts USING (model, label, slot))"""

# Its verdicts. They also need testing(model, row_id) and tested_slots(row_id, slot).
BAYES_PREDICTIONS = """
    evidence AS (
        SELECT model, row_id, thetas.label, sum(log_theta) AS evidence
        FROM testing JOIN tested_slots USING (row_id) JOIN thetas USING (model, slot) GROUP BY ALL),
    chances AS (
        SELECT model, row_id, priors.label AS band, log_prior + coalesce(evidence, 0) AS score,
               exp(score) / sum(exp(score)) OVER (PARTITION BY model, row_id) AS probability
        FROM testing JOIN priors USING (model) LEFT JOIN evidence USING (model, row_id, label)),
    verdicts AS (
        SELECT model, row_id, first(band ORDER BY round(score, 10) DESC, band) AS prediction,
               max(probability) AS confidence
        FROM testing LEFT JOIN chances USING (model, row_id) GROUP BY model, row_id)"""

# One naive Bayes model on the 75/25 split of the coded offers.
HOLDOUT_BAYES = f"""{SLOTS},
    model_slots AS (SELECT 0 AS model, slot FROM slots),
    training AS (
        SELECT 0 AS model, 1::DOUBLE AS smoothing, row_id, label
        FROM coded_offers WHERE md5(row_id::VARCHAR) < 'c000'),
    testing AS (SELECT 0 AS model, row_id FROM coded_offers WHERE md5(row_id::VARCHAR) >= 'c000'),
    tested_slots AS (FROM set_slots), {BAYES_PARAMETERS}, {BAYES_PREDICTIONS}"""
