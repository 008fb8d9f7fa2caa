"""Data quality checks for issues that cleaning and encoding miss: misspelled categories and implausible values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.rules import is_clean, is_encodable
from fareband.functions.values import hours_between
from fareband.operators.counts import unpivot_categories, count_by
from fareband.operators.lookups import join_lookup
from fareband.operators.quantiles import value_ranges
from fareband.operators.sizing import checkpoint, materialize
from fareband.schemas import CATEGORY_COLUMNS
from fareband.sources.tables import read_offers

# Tolerance in hours between the reported and scheduled durations, since reported durations are rounded.
_TIMETABLE_SLACK = 0.1


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that differ from a more frequent one only in case, accents or leading and trailing spaces.

    Each variant gets its own code and one-hot feature, fitted on only a few rows. ``usual_spelling`` is
    the most frequent spelling, with ties broken by byte order.
    """
    categories = unpivot_categories(
        read_offers(spark, data_dir).filter(is_clean())
    ).dropna(subset=["category"])
    counts = checkpoint(count_by(categories, "column_name", "category"))
    spellings = counts.withColumn(
        "name", F.collate(F.trim("category"), "UNICODE_CI_AI")
    )
    canonical = spellings.groupBy("column_name", "name").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("usual_spelling"),
        F.max("n").alias("n_usual"),
    )
    return (
        spellings.join(canonical, ["column_name", "name"])
        .filter(F.col("category") != F.col("usual_spelling"))
        .select("column_name", "category", "n", "usual_spelling", "n_usual")
    )


def implausible_offers(
    spark: SparkSession, data_dir: str, *, price_factor: float = 5.0
) -> DataFrame:
    """Flag encodable offers with implausible prices or times, returning one row per id.

    ``doubts`` lists the failed checks. A price is an outlier if it exceeds ``price_factor`` times the exact
    median for its route, vehicle type and class. These outliers skew the histogram and fill the top band.
    """
    offers = read_offers(spark, data_dir).filter(is_encodable())
    medians = materialize(
        value_ranges(offers, CATEGORY_COLUMNS, "price").select(
            *CATEGORY_COLUMNS, "median_price"
        )
    )

    price = F.col("price")
    median = F.col("median_price")
    scheduled = hours_between("departure", "arrival")
    checks = {
        "negative_price": price < 0,
        "high_price": (median > 0) & (price > price_factor * median),
        "arrival_before_departure": scheduled < 0,
        "duration_off_timetable": (scheduled >= 0)
        & (F.abs(F.col("duration") - scheduled) > _TIMETABLE_SLACK),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in checks.items())
    )
    flagged = (
        join_lookup(offers, medians, CATEGORY_COLUMNS)
        .withColumn("doubts", reasons)
        .filter(F.col("doubts") != "")
    )
    return count_by(flagged, "id", "doubts", "price", "median_price").withColumnRenamed(
        "n", "n_rows"
    )


JOBS = (category_spelling_variants, implausible_offers)
