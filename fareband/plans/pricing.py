"""Jobs that measure prediction error in currency units rather than price bands."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.lots import TRAIN_FRACTION, hash_bucket, is_within_fraction
from fareband.functions.rules import is_encodable
from fareband.functions.values import array_literal
from fareband.models.catalog import CLASSIFIERS, LOGISTIC_REGRESSION
from fareband.models.holdout import HoldOut, Trial, evaluate_classifiers
from fareband.models.regression import AdditiveModel
from fareband.models.slots import SlotLayout
from fareband.models.tally import CASE_COLUMNS
from fareband.operators.encoding import Encoding, OfferProfile
from fareband.operators.quantiles import value_ranges
from fareband.schemas import PRICE_BANDS
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import read_offers

REGRESSION_ERROR = "price_regression_error"

# Nominal coverage levels of the price prediction intervals.
INTERVAL_LEVELS = (0.5, 0.8, 0.95)


def predicted_price_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each classifier's predicted bands to prices, and report the mean absolute error (MAE) per route.

    Each band maps to the lower median of its training prices. ``banding_error`` is the error that
    remains when every band is predicted correctly, so it is the best-case baseline for a classifier.
    """
    encoded, _ = _encode_with_prices(spark, data_dir)
    fractions = sorted({classifier.train_share for classifier in CLASSIFIERS})
    train_splits = F.array_compact(
        F.array(*(F.when(is_within_fraction(F.col("lot"), f), f) for f in fractions))
    )
    band_stats = value_ranges(
        encoded.withColumn("share", F.explode(train_splits)),
        ["share", "label"],
        "price",
    )
    medians = {(row.share, row.label): row.median_price for row in band_stats.collect()}

    def compute_route_errors(trial: Trial) -> DataFrame:
        prices = [
            medians.get((trial.classifier.train_share, band))
            for band in range(PRICE_BANDS)
        ]

        def mean_abs_error(band_column: str) -> Column:
            return F.avg(
                F.abs(
                    F.col("price")
                    - F.get(array_literal(prices, "array<double>"), band_column)
                )
            )

        model_name = F.lit(trial.classifier.name).alias("model_name")
        by_route = trial.answered_rows().groupBy(model_name, "origin", "destination")
        return by_route.agg(
            F.count("*").alias("n_test"),
            mean_abs_error("prediction").alias("mean_abs_error"),
            mean_abs_error("label").alias("banding_error"),
        )

    return evaluate_classifiers(encoded, compute_route_errors)


def price_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a least-squares price model on 75% of the offers, write the test MAE, and return the test predictions."""
    encoded, encoding = _encode_with_prices(spark, data_dir)
    is_train = is_within_fraction(F.col("lot"), TRAIN_FRACTION)
    model = AdditiveModel.fit(
        encoded.filter(is_train), "price", SlotLayout.for_all_codes(encoding)
    )
    predictions = encoded.filter(~is_train).select(
        "id", "price", model.estimate().alias("predicted_price")
    )

    mae = F.avg(F.abs(F.col("price") - F.col("predicted_price")))
    metrics = predictions.agg(F.count("*").alias("n_test"), mae.alias("mean_abs_error"))
    OutputDir(spark, output_dir).write_csv(REGRESSION_ERROR, metrics)
    return predictions.distinct()


def price_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price prediction intervals for the held-out offers, and report their empirical coverage per route.

    An interval excludes the lowest and highest bands while the logistic regression's probability for each tail
    stays below half of ``1 - level``. Its bounds are the minimum and maximum training prices of the remaining bands.
    A ``coverage`` below ``level`` means the route's intervals are overconfident. It is null without training rows.
    """
    encoded, _ = _encode_with_prices(spark, data_dir)
    fraction = LOGISTIC_REGRESSION.train_share
    bands = (
        encoded.filter(is_within_fraction(F.col("lot"), fraction))
        .groupBy("label")
        .agg(F.min("price"), F.max("price"))
    )
    bounds_by_label = {
        label: [min_price, max_price] for label, min_price, max_price in bands.collect()
    }
    band_bounds = array_literal(
        [bounds_by_label.get(band) for band in range(PRICE_BANDS)],
        "array<array<double>>",
    )

    lower_bounds = F.array(
        *(
            F.get(band_bounds, _band_at_quantile((1 - level) / 2))[0]
            for level in INTERVAL_LEVELS
        )
    )
    upper_bounds = F.array(
        *(
            F.get(band_bounds, _band_at_quantile((1 + level) / 2))[1]
            for level in INTERVAL_LEVELS
        )
    )
    trial = Trial.run(LOGISTIC_REGRESSION, HoldOut.of(encoded, [fraction]))
    case_bounds = trial.scored_cases.select(
        *CASE_COLUMNS, "n", lower_bounds.alias("low"), upper_bounds.alias("high")
    )
    scored = (
        replace(trial, scored_cases=case_bounds)
        .answered_rows()
        .withColumn("level", F.lit(list(INTERVAL_LEVELS)))
    )

    intervals = scored.select(
        "origin", "destination", "price", F.inline(F.arrays_zip("level", "low", "high"))
    )
    return intervals.groupBy("origin", "destination", "level").agg(
        F.count("*").alias("n_test"),
        F.avg(F.col("price").between(F.col("low"), F.col("high")).cast("double")).alias(
            "coverage"
        ),
        F.avg(F.col("high") - F.col("low")).alias("mean_width"),
    )


def _band_at_quantile(quantile: float) -> Column:
    """Return the first band whose cumulative ``probability`` reaches ``quantile``."""

    def is_below_quantile(_: Column, band: Column) -> Column:
        return (
            F.aggregate(
                F.slice("probability", 1, band + 1), F.lit(0.0), lambda acc, x: acc + x
            )
            < quantile
        )

    return F.size(F.filter("probability", is_below_quantile))


def _encode_with_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoding]:
    """Fit an encoding on all encodable offers; return the encoded rows with a ``lot`` hash bucket, and the encoding."""
    offers = read_offers(spark, data_dir).filter(is_encodable())
    encoding = OfferProfile.of(offers).encoding()
    return encoding.apply(offers).withColumn("lot", hash_bucket("id")), encoding


JOBS = (predicted_price_error, price_regression_job, price_interval_coverage)
