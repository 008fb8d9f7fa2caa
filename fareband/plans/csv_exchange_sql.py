"""DuckDB reference queries for the CSV jobs."""

# Raw offer columns and their SQL types.
_TYPES = {
    "id": "BIGINT",
    "company": "VARCHAR",
    "origin": "VARCHAR",
    "destination": "VARCHAR",
    "departure": "TIMESTAMPTZ",
    "arrival": "TIMESTAMPTZ",
    "duration": "DOUBLE",
    "vehicle_type": "VARCHAR",
    "vehicle_class": "VARCHAR",
    "price": "DOUBLE",
    "fare": "VARCHAR",
    "seats": "INT",
    "meta": "VARCHAR",
    "insert_date": "TIMESTAMPTZ",
}

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _strict_cast(expr: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return expr
    if sql_type == "TIMESTAMPTZ":
        pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
        return f"if({is_valid}, try_cast({expr} || '+00' AS TIMESTAMPTZ), NULL)"
    pattern = r"-?\d+(\.\d+)?" if sql_type == "DOUBLE" else r"-?\d+"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"


_SPLIT_LINES = f"""(
    SELECT *, if(regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{13}}'),
                 [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                  FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)], NULL) AS fields
    FROM offer_csv_lines WHERE line_text NOT IN ('', '{",".join(_TYPES)}'))"""

_TYPED_COLUMNS = ", ".join(
    f"{_strict_cast(f'fields[{i}]', _TYPES[name])} AS {name}"
    for i, name in enumerate(_TYPES, 1)
)
_CAST_ERROR_CASES = " ".join(
    f"WHEN fields[{i}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for i, name in enumerate(_TYPES, 1)
)

_PARSED_LINES = f"""(
    SELECT *, CASE WHEN fields IS NULL THEN 'shape' {_CAST_ERROR_CASES} END AS reason
    FROM (SELECT *, {_TYPED_COLUMNS} FROM {_SPLIT_LINES}))"""

INGEST_OFFER_CSV = (
    f"SELECT file_name, {', '.join(_TYPES)} FROM {_PARSED_LINES} WHERE reason IS NULL"
)

QUARANTINE_OFFER_CSV = f"""
SELECT line_id, file_name, line_no, line_text, reason FROM {_PARSED_LINES} WHERE reason IS NOT NULL"""

INFER_CSV_COLUMN_TYPES = f"""
SELECT file_name, column_name, count(text) AS n_values,
       CASE count(text) WHEN 0 THEN 'string'
            WHEN count({_strict_cast("text", "INT")}) THEN 'int'
            WHEN count({_strict_cast("text", "BIGINT")}) THEN 'bigint'
            WHEN count({_strict_cast("text", "DOUBLE")}) THEN 'double'
            WHEN count({_strict_cast("text", "TIMESTAMPTZ")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (SELECT DISTINCT file_name, unnest({list(_TYPES)}) AS column_name FROM offer_csv_lines)
LEFT JOIN (SELECT file_name, unnest({list(_TYPES)}) AS column_name, unnest(fields) AS text FROM {_SPLIT_LINES})
USING (file_name, column_name)
GROUP BY file_name, column_name"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}" for name in _TYPES if _TYPES[name] == "VARCHAR"
)

EXPORT_OFFERS_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM ticket_offers"
