"""Jobs that bin prices and durations into equal-frequency bands and profile those bands."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareband.functions.lots import SAMPLE_FRACTION, hash_bucket, is_within_fraction
from fareband.functions.rules import (
    has_usable_price,
    is_clean,
    is_encodable,
    is_filled,
    is_priced,
)
from fareband.functions.values import assign_band, total
from fareband.operators.bands import BandCuts, make_cuts_unique
from fareband.operators.counts import unpivot_categories, count_by, share_within
from fareband.operators.encoding import OfferProfile
from fareband.operators.ordering import running_totals
from fareband.operators.quantiles import cut_numbers_at_value, count_cuts_at_or_below
from fareband.operators.sizing import limit_sketch_partitions, materialize
from fareband.schemas import BANDS, PRICE_BANDS
from fareband.sources.tables import create_dataframe, read_offers, read_table

# The relative rank error of a quantile sketch is at most 1/accuracy.
_TABLE_ACCURACY = 10_000
_ROUTE_ACCURACY = 1_000


def quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price and duration quantiles and the cut points derived from them.

    Duplicate price quantiles are increased slightly. Duplicate duration quantiles get a null cut point.
    """
    offers = read_offers(spark, data_dir).filter(is_encodable())
    quantiles = OfferProfile.of(offers, tuple(BANDS)).quantiles
    durations = quantiles["duration"]
    cuts = {
        "price": make_cuts_unique(quantiles["price"]),
        "duration": [
            None if value in durations[:index] else value
            for index, value in enumerate(durations)
        ],
    }
    rows = [
        (column, cut_no, *values)
        for column in BANDS
        for cut_no, values in enumerate(zip(quantiles[column], cuts[column]), start=1)
    ]
    return create_dataframe(
        spark, rows, "column_name string, cut_no int, quantile_value double, cut double"
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 50 equal-width bins and the number of quantiles in each bin."""
    offers = read_offers(spark, data_dir).filter(is_priced())
    return OfferProfile.of(offers, ("price",)).price_histogram()


def price_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the min, mean and max price for each price band.

    The offers are scanned once; both cut points and statistics are derived from the price value counts.
    """
    profile = OfferProfile.of(
        read_offers(spark, data_dir).filter(is_encodable()), ("price",)
    )
    price_counts = profile.counts.frame.select(
        F.col("number_value").alias("price"), "n"
    )
    all_bands = spark.range(PRICE_BANDS, numPartitions=1).select(
        F.col("id").cast("int").alias("label")
    )
    return (
        price_counts.withColumn("label", profile.cuts().label())
        .unionByName(all_bands, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            total("n").alias("n"),
            F.min("price").alias("min_price"),
            (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("mean_price"),
            F.max("price").alias("max_price"),
        )
    )


def price_bands_per_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price bands from per-fare quantiles. Duplicate quantiles result in fewer bands."""
    offers = read_offers(spark, data_dir).filter(
        is_filled("fare", "vehicle_class") & has_usable_price()
    )
    ranked = running_totals(
        materialize(count_by(offers, "fare", "price")), ["fare"], ["price"]
    )
    # Prices with the same number of cut points at or below them belong to the same band.
    bands = ranked.groupBy(
        "fare", count_cuts_at_or_below(PRICE_BANDS).alias("reached")
    ).agg(
        F.sum("n").alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    label = F.count_if(F.col("reached") > 0).over(
        Window.partitionBy("fare").orderBy("reached")
    )
    return bands.select(
        "fare", label.cast("int").alias("label"), "n", "min_price", "max_price"
    )


def category_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price band distribution for each station, vehicle type and vehicle class."""
    offers = read_offers(spark, data_dir).filter(is_encodable())
    labelled = offers.withColumn(
        "label", OfferProfile.of(offers, ("price",)).cuts().label()
    )
    counts = count_by(
        unpivot_categories(labelled, "label"), "column_name", "category", "label"
    )
    return counts.withColumn("share", share_within("column_name", "category"))


def sample_cut_accuracy(
    spark: SparkSession, data_dir: str, *, share: float = SAMPLE_FRACTION
) -> DataFrame:
    """Compare price cut points computed on a sample with those computed on the full table.

    ``n_between`` counts the offers that fall between the sample and full-table values of a cut point.
    """
    offers = read_offers(spark, data_dir).filter(is_priced())
    counts = offers.groupBy("fare", "price").agg(
        F.count("*").alias("full"),
        F.count_if(is_within_fraction(hash_bucket("id"), share)).alias("sample"),
    )
    scopes = ("full", "sample")
    ranked = running_totals(materialize(counts), ["fare"], ["price"], scopes)
    cuts = (
        ranked.withColumns(
            {scope: cut_numbers_at_value(PRICE_BANDS, scope) for scope in scopes}
        )
        .unpivot(["price", "full_before"], list(scopes), "scope", "cut_nos")
        .withColumn("cut_no", F.explode("cut_nos"))
    )

    def get_scope_value(scope: str, column: str) -> Column:
        return F.max(F.when(F.col("scope") == scope, F.col(column)))

    return cuts.groupBy("cut_no").agg(
        get_scope_value("full", "price").alias("full_cut"),
        get_scope_value("sample", "price").alias("sample_cut"),
        F.abs(
            get_scope_value("full", "full_before")
            - get_scope_value("sample", "full_before")
        ).alias("n_between"),
    )


def band_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and incoming offer distributions over the saved bands to detect when a refit is needed."""
    band_cuts = BandCuts.load(spark, data_dir)
    band_columns = [
        assign_band(column, band_cuts.cuts[column].values()).alias(column)
        for column in BANDS
    ]

    def read_banded_offers(table_name: str) -> DataFrame:
        offers = (
            read_table(spark, data_dir, table_name)
            .filter(is_clean())
            .select(*band_columns)
        )
        return offers.unpivot([], list(BANDS), "column_name", "band").withColumn(
            "table", F.lit(table_name)
        )

    all_bands = [
        (column, band, None)
        for column in BANDS
        for band in range(band_cuts.n_bands(column))
    ]
    counts = (
        create_dataframe(spark, all_bands, "column_name string, band int, table string")
        .union(read_banded_offers("ticket_offers"))
        .union(read_banded_offers("offer_feed"))
        .filter(F.col("band").isNotNull())
        .groupBy("column_name", "band")
        .agg(
            F.count_if(F.col("table") == "ticket_offers").alias("n_stored"),
            F.count_if(F.col("table") == "offer_feed").alias("n_feed"),
        )
    )
    return counts.withColumns(
        {
            f"share_{source}": share_within("column_name", count=f"n_{source}")
            for source in ("stored", "feed")
        }
    )


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign bands to encodable offers using approximate quantiles, for high-cardinality prices.

    Duplicate quantiles are retained, so some bands may be empty. Only the sketches are shuffled.
    """
    offers = read_offers(spark, data_dir).filter(is_encodable())
    sketches = (_approx_cuts(column, _TABLE_ACCURACY).alias(column) for column in BANDS)
    cuts = limit_sketch_partitions(offers).agg(*sketches).first()
    return offers.select(
        "id",
        "price",
        "duration",
        assign_band("price", cuts.price or ()).alias("label"),
        assign_band("duration", cuts.duration or ()).alias("duration_buckets"),
    )


def approx_route_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cut points for 15 price bands per route in one pass."""
    offers = read_offers(spark, data_dir).filter(
        is_priced() & is_filled("origin", "destination")
    )
    return (
        limit_sketch_partitions(offers)
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("n"),
            _approx_cuts("price", _ROUTE_ACCURACY).alias("cuts"),
        )
        .select(
            "origin", "destination", "n", F.posexplode("cuts").alias("place", "cut")
        )
        .select(
            "origin", "destination", (F.col("place") + 1).alias("cut_no"), "n", "cut"
        )
    )


def _approx_cuts(column: str, accuracy: int) -> Column:
    n_bands = BANDS[column]
    return F.percentile_approx(
        column, [cut_no / n_bands for cut_no in range(1, n_bands)], accuracy
    )


JOBS = (
    quantile_cuts,
    price_histogram,
    price_band_profile,
    price_bands_per_fare,
    category_band_counts,
    sample_cut_accuracy,
    band_drift,
    approx_price_bands,
    approx_route_price_cuts,
)
