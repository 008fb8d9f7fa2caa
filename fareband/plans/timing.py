"""Jobs that analyze temporal price patterns, which the models cannot capture because they use no timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareband.functions.rules import is_filled, is_priced
from fareband.functions.values import hours_between, utc_date, utc_hour
from fareband.operators.association import chi_square_association
from fareband.operators.bands import BandCuts
from fareband.operators.quantiles import value_ranges
from fareband.schemas import CATEGORY_COLUMNS
from fareband.sources.tables import read_offers

_HOURS_PER_WEEK = 7 * 24

# Composite key for a journey: offers that share it are for the same seat class on the same train.
_JOURNEY = ("company", *CATEGORY_COLUMNS, "departure")


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's price range and exact median, grouped by whole weeks until departure."""
    offers = _read_timestamped_offers(spark, data_dir).withColumn(
        "weeks_ahead", _weeks_ahead()
    )
    return value_ranges(offers, ["origin", "destination", "weeks_ahead"], "price")


def journey_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price increases, decreases and saved-band changes between a journey's consecutive observations, per route.

    A model predicts the same band for all offers of a journey, so each band change implies a misclassification.
    Only a journey's latest price per UTC day is used, which also limits its window partition to one row
    per day, regardless of how often it was observed.
    """
    daily_prices = (
        _read_timestamped_offers(spark, data_dir)
        .groupBy(*_JOURNEY, utc_date("insert_date").alias("day"))
        .agg(F.max_by("price", F.struct("insert_date", "id")).alias("price"))
        .withColumn("label", BandCuts.load(spark, data_dir).label())
    )
    window = Window.partitionBy(*_JOURNEY).orderBy("day")
    deltas = daily_prices.withColumns(
        {f"{c}_step": F.col(c) - F.lag(c).over(window) for c in ("price", "label")}
    )
    return deltas.groupBy("origin", "destination").agg(
        F.count_if(F.isnull("price_step")).alias("n_journeys"),
        F.count("price_step").alias("n_steps"),
        F.count_if(F.col("price_step") > 0).alias("n_rises"),
        F.count_if(F.col("price_step") < 0).alias("n_falls"),
        F.count_if(F.col("label_step") != 0).alias("n_band_changes"),
    )


def time_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved price band's association with departure hour, weekday and month (UTC), and lead time in weeks.

    The statistics are comparable to those from ``feature_label_association``, and show which features are worth adding.
    """
    departure_date = utc_date("departure")
    time_features = {
        "departure_hour": utc_hour("departure"),
        "departure_weekday": F.weekday(departure_date),
        "departure_month": F.month(departure_date),
        "weeks_ahead": _weeks_ahead(),
    }
    offers = _read_timestamped_offers(spark, data_dir).withColumns(
        {**time_features, "label": BandCuts.load(spark, data_dir).label()}
    )
    return chi_square_association(offers, list(time_features), "label")


def _read_timestamped_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the priced offers with a non-null route, departure and observation time (``insert_date``)."""
    has_required_fields = is_filled("origin", "destination", "departure", "insert_date")
    return read_offers(spark, data_dir).filter(is_priced() & has_required_fields)


def _weeks_ahead() -> Column:
    return F.floor(hours_between("insert_date", "departure") / _HOURS_PER_WEEK).cast(
        "int"
    )


JOBS = (booking_curve, journey_price_moves, time_label_association)
