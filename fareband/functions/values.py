"""Numeric and timestamp column expressions. None depends on the session time zone or ANSI mode."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def is_finite(column: str) -> Column:
    """Check that a value is not null, NaN or infinite. Uses plain comparisons to allow Parquet predicate pushdown."""
    value = F.col(column)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def assign_band(column: str, boundaries: Iterable[float]) -> Column:
    """Count the band boundaries at or below a value using binary search. Null and non-finite values return null."""
    sorted_boundaries = sorted(
        boundary for boundary in boundaries if not math.isnan(boundary)
    )

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(`{column}` < double('{sorted_boundaries[mid]}'), {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return F.when(
        is_finite(column), F.expr(build_search_expr(0, len(sorted_boundaries)))
    )


def array_literal(values: Sequence, array_type: str) -> Column:
    """Encode a possibly long or nested list as a single literal to avoid one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)


def lookup_column_setting(settings: Mapping[str, int]) -> Column:
    """Look up each row's ``column_name`` in ``settings``."""
    return F.coalesce(
        *(
            F.when(F.col("column_name") == name, value)
            for name, value in settings.items()
        )
    )


def total(value: Column | str) -> Column:
    """Sum counts, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def utc_timestamp(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC unless it has an explicit offset. Unparseable strings return null."""
    in_utc = F.concat(text, F.lit("Z"))
    midnight_in_utc = F.concat(text, F.lit(" 00:00:00Z"))
    return F.coalesce(
        *(
            candidate.try_cast("timestamp")
            for candidate in (in_utc, midnight_in_utc, text)
        )
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(column: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(column), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR
    ).cast("int")


def hours_between(start: str, end: str) -> Column:
    """Return the elapsed hours between two timestamps, unaffected by daylight saving time changes."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (_SECONDS_PER_HOUR * 1e6)
