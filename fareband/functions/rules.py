"""Validation rules that determine which offers a job may use.

There are three increasingly strict levels: *clean* offers pass the cleaning stage, *priced* offers
also have a finite price, and *encodable* offers have every field that the models require.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareband.functions.values import is_finite
from fareband.schemas import CATEGORY_COLUMNS

MODELLED_FARE = "Flexible"


def is_filled(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def has_modelled_fare() -> Column:
    """Check that the fare matches ``MODELLED_FARE`` exactly, including case and whitespace."""
    return F.col("fare") == MODELLED_FARE


def has_usable_price() -> Column:
    """Check that the price is finite and non-zero. Negative prices are allowed."""
    return is_finite("price") & (F.col("price") != 0)


def is_clean() -> Column:
    """Check for the modelled fare, a non-null vehicle class and a non-null, non-zero price. NaN prices pass."""
    return has_modelled_fare() & is_filled("vehicle_class") & (F.col("price") != 0)


def is_priced() -> Column:
    """Check that an offer is clean and has a finite price."""
    return is_clean() & is_finite("price")


def is_encodable() -> Column:
    """Check that an offer is clean and has none of the errors reported by ``encoding_errors``."""
    return is_priced() & has_features()


def has_features() -> Column:
    """Check that all four categorical columns are non-null and the duration is finite, regardless of price."""
    return is_filled(*CATEGORY_COLUMNS) & is_finite("duration")


def cleaning_status() -> Column:
    """Return the first cleaning rule that a raw offer fails, or ``kept`` if it passes them all."""
    return (
        F.when(F.col("vehicle_class").isNull(), "null_class")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("price") == 0, "zero_price")
        .when(F.col("fare").isNull(), "null_fare")
        .when(~has_modelled_fare(), "other_fare")
        .otherwise("kept")
    )


def encoding_errors() -> Column:
    """Return a comma-separated list of the columns that prevent encoding a clean offer; empty if there are none."""
    checks = {
        "origin": is_filled,
        "destination": is_filled,
        "duration": is_finite,
        "vehicle_type": is_filled,
        "price": is_finite,
    }
    return F.concat_ws(
        ",", *(F.when(~is_valid(column), column) for column, is_valid in checks.items())
    )
