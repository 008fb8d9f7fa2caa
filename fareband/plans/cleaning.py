"""Jobs that clean raw offers and report on the retained and rejected rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareband.functions.lots import SAMPLE_FRACTION, hash_bucket, is_within_fraction
from fareband.functions.rules import cleaning_status, encoding_errors, is_clean
from fareband.operators.counts import count_by, share_within
from fareband.operators.ordering import with_sort_position
from fareband.schemas import OFFER_COLUMNS
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import read_offers

_CHEAPEST_FIRST = ("price", "id")


def clean(raw_offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Return clean offers, including duplicates, with ``extra_columns`` and the eight columns used downstream."""
    return raw_offers.filter(is_clean()).select(*extra_columns, *OFFER_COLUMNS)


def stable_sample(offers: DataFrame, share: float = SAMPLE_FRACTION) -> DataFrame:
    """Sample offers deterministically by selecting the ids in the lowest hash buckets."""
    return offers.filter(is_within_fraction(hash_bucket("id"), share))


def clean_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all valid Flexible offers with the eight columns used downstream."""
    out = OutputDir(spark, output_dir)
    out.write("clean_offers", clean(read_offers(spark, data_dir)))
    return out.read("clean_offers")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per company, the raw offers rejected by each cleaning rule and those retained."""
    classified = read_offers(spark, data_dir).withColumn("outcome", cleaning_status())
    return count_by(classified, "company", "outcome").withColumn(
        "share", share_within("company")
    )


def offers_sorted_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based row numbers to clean offers, ordered by ascending price (NaN last), then id."""
    return with_sort_position(
        clean(read_offers(spark, data_dir), "id"), _CHEAPEST_FIRST, "sort_position"
    )


def cheapest_offers_preview(
    spark: SparkSession, data_dir: str, *, rows: int = 10
) -> DataFrame:
    """Return the ``rows`` cheapest clean offers without a full table sort."""
    cheapest = (
        clean(read_offers(spark, data_dir), "id").orderBy(*_CHEAPEST_FIRST).limit(rows)
    )
    return cheapest.select(
        F.row_number().over(Window.orderBy(*_CHEAPEST_FIRST)).alias("place"), "*"
    )


def stable_offer_sample(
    spark: SparkSession, data_dir: str, *, share: float = SAMPLE_FRACTION
) -> DataFrame:
    """Sample clean offers by id hash, so that membership is unaffected by the cluster, data layout or new rows."""
    return stable_sample(clean(read_offers(spark, data_dir), "id"), share)


def validate_before_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the offers that pass cleaning but cannot be encoded.

    The invalid offers are written to the quarantine table. The returned summary has one row per id,
    with the invalid columns and the row count.
    """
    validated = clean(read_offers(spark, data_dir), "id").withColumn(
        "faults", encoding_errors()
    )
    out = OutputDir(spark, output_dir)
    out.write("faulty_offers", validated.filter(F.col("faults") != ""))
    return count_by(out.read("faulty_offers"), "id", "faults").withColumnRenamed(
        "n", "n_rows"
    )


JOBS = (
    clean_offers,
    cleaning_funnel,
    offers_sorted_by_price,
    cheapest_offers_preview,
    stable_offer_sample,
    validate_before_encoding,
)
