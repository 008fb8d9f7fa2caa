"""Jobs that encode categorical columns as codes and numeric columns as bands, and decode them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.lots import TRAIN_FRACTION, hash_bucket, is_within_fraction
from fareband.functions.rules import has_modelled_fare, is_clean, is_encodable
from fareband.operators.codes import index_by_frequency
from fareband.operators.counts import count_by, value_counts
from fareband.operators.encoding import Encoding, OfferProfile
from fareband.operators.lookups import join_lookup
from fareband.operators.ordering import number_rows
from fareband.operators.sizing import materialize
from fareband.schemas import CATEGORY_COLUMNS, ENCODED_COLUMNS
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import read_offers, read_table


def category_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup tables for stations, vehicle types and classes, indexed by descending frequency."""
    offers = read_offers(spark, data_dir).filter(is_clean())
    out = OutputDir(spark, output_dir)
    out.write(
        "category_dictionaries",
        index_by_frequency(materialize(value_counts(offers, CATEGORY_COLUMNS))),
    )
    return out.read("category_dictionaries")


def label_reindex(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map price band labels to contiguous indices by descending frequency, then restore the labels.

    The mapping is saved, and both lookups use the saved copy. Frequency ties are broken by sorting
    the labels as strings, so that the indices match Spark's ``StringIndexer``.
    """
    encoded = read_table(spark, data_dir, "coded_offers")
    counts = materialize(
        count_by(encoded, "label").withColumn("column_name", F.lit("label"))
    )
    order_by = [F.desc("n"), F.col("label").cast("string")]
    numbered = number_rows(counts, ["column_name"], order_by, "indexed_label")
    out = OutputDir(spark, output_dir)
    out.write(
        "label_index", numbered.select("label", F.col("indexed_label").cast("int"))
    )

    label_index = out.read("label_index")
    indexed = join_lookup(encoded, counts.narrowed(label_index), ["label"])
    reverse_lookup = counts.narrowed(
        label_index.withColumnRenamed("label", "restored_label")
    )
    return join_lookup(indexed, reverse_lookup, ["indexed_label"]).select(
        "row_id", "indexed_label", "restored_label"
    )


def decode_coded_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode codes to category names and bands to price and duration ranges. Unbounded ends are null."""
    encoding = Encoding.load(spark, data_dir)
    bounds = (
        encoding.cuts.lower_limit(
            column, F.col(band_column).cast("long") + offset
        ).alias(f"{column}_{suffix}")
        for column, band_column in (
            ("price", "label"),
            ("duration", "duration_buckets"),
        )
        for offset, suffix in enumerate(("from", "below"))
    )
    decoded = encoding.codes.decode(read_table(spark, data_dir, "coded_offers"))
    return decoded.select("row_id", *CATEGORY_COLUMNS, *bounds)


def encode_feed_with_saved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all Flexible offers in the feed, including invalid ones, with the saved codes and cut points.

    Null and unseen categories get their column's fallback code. Invalid numeric values get a null band.
    """
    feed = read_table(spark, data_dir, "offer_feed").filter(has_modelled_fare())
    encoded = Encoding.load(spark, data_dir).apply_with_spare_codes(feed)
    return encoded.select("feed_seq", "id", *ENCODED_COLUMNS)


def encode_test_rows_from_training(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Encode the test set with codes and cut points fitted on the training set only."""
    offers = read_offers(spark, data_dir).filter(is_encodable())
    is_train = is_within_fraction(hash_bucket("id"), train_share)
    encoding = OfferProfile.of(offers.filter(is_train)).encoding()
    return encoding.apply_with_spare_codes(offers.filter(~is_train)).select(
        "id", *ENCODED_COLUMNS
    )


JOBS = (
    category_dictionaries,
    label_reindex,
    decode_coded_offers,
    encode_feed_with_saved_codes,
    encode_test_rows_from_training,
)
