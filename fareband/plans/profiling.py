"""Data profiling jobs for offers: null counts, value ranges, cardinality and frequent values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.rules import is_priced
from fareband.functions.values import is_finite
from fareband.operators.quantiles import value_ranges
from fareband.operators.sizing import limit_sketch_partitions
from fareband.schemas import BANDS, CATEGORY_COLUMNS, RAW_OFFER
from fareband.sources.tables import read_offers

_MEASURES = ("duration", "price", "seats")

# 2^14 HyperLogLog registers per column give a standard error of 0.8%.
_REGISTER_BITS = 14

# At this size, the frequent-items sketch's error is below 0.1% of the row count. A 0.75% threshold
# therefore reports every value with a frequency of at least 1%, and none with a frequency below 0.5%.
_TRACKED_VALUES = 4096
_FREQUENT_SHARE = 0.0075


def raw_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts per column, plus the finite minimum and maximum of each measure column."""

    def summarize_column(position: int, column: str) -> Column:
        finite = (
            F.when(is_finite(column), F.col(column))
            if column in _MEASURES
            else F.lit(None)
        ).cast("double")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(column)).alias("n_null"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
        )

    summaries = F.array(
        *(
            summarize_column(*indexed_column)
            for indexed_column in enumerate(RAW_OFFER.names, start=1)
        )
    )
    return (
        read_offers(spark, data_dir)
        .agg(summaries.alias("columns"))
        .select(F.inline("columns"))
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to identify candidate categorical features."""

    def estimate_cardinality(column: str) -> Column:
        # Hash values first: the sketch does not support doubles or timestamps, and ignores empty strings.
        value_hash = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("n_filled"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _REGISTER_BITS)).alias(
                "n_distinct"
            ),
        )

    estimates = F.array(*map(estimate_cardinality, RAW_OFFER.names))
    return (
        limit_sketch_partitions(read_offers(spark, data_dir))
        .agg(estimates.alias("columns"))
        .select(F.inline("columns"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and durations frequent enough to cause duplicate band boundaries, using a fixed-memory sketch."""

    def estimate_top_k(column: str) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0.
        value = F.when(is_finite(column), F.col(column) + 0.0)
        top_k = F.call_function(
            "approx_top_k", value, F.lit(_TRACKED_VALUES), F.lit(_TRACKED_VALUES)
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(value).alias("n"),
            top_k.alias("tracked"),
        )

    return (
        limit_sketch_partitions(read_offers(spark, data_dir).filter(is_priced()))
        .agg(F.array(*map(estimate_top_k, BANDS)).alias("columns"))
        .select(F.inline("columns"))
        .select(
            "column_name", "n", F.inline("tracked").alias("number_value", "n_estimate")
        )
        .filter(
            F.col("number_value").isNotNull()
            & (F.col("n_estimate") >= _FREQUENT_SHARE * F.col("n"))
        )
        .drop("n")
    )


def route_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and exact median price and duration per route, vehicle type and class.

    A narrow range means the model's features almost fully determine the price. Medians are computed
    from value counts, so high-volume routes need no more memory than low-volume ones.
    """
    offers = read_offers(spark, data_dir).filter(is_priced())
    unpivoted = offers.unpivot(
        list(CATEGORY_COLUMNS), list(BANDS), "measure", "value"
    ).filter(is_finite("value"))
    stats = value_ranges(unpivoted, [*CATEGORY_COLUMNS, "measure"], "value")

    def pivot_stat(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return stats.groupBy(*CATEGORY_COLUMNS).agg(
        pivot_stat("price", "n").alias("n"),
        pivot_stat("price", "min_value").alias("min_price"),
        pivot_stat("price", "median_value").alias("median_price"),
        pivot_stat("price", "max_value").alias("max_price"),
        pivot_stat("duration", "median_value").alias("median_duration"),
    )


JOBS = (
    raw_column_summary,
    approx_distinct_values,
    approx_frequent_values,
    route_price_summary,
)
