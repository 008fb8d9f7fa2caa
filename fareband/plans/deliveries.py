"""Incremental updates of stored tables from a delivery, the batch of offers in ``offer_feed``.

A job's first run in an output directory initializes its state from the input tables. Later runs resume
from the stored state, so deliveries can be applied in sequence, and reapplying one is idempotent.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.rules import is_clean
from fareband.operators.codes import CodeBook
from fareband.operators.counts import unpivot_categories, count_by
from fareband.operators.layers import LayeredTable
from fareband.operators.lookups import filter_by_keys
from fareband.operators.sizing import checkpoint, measure
from fareband.operators.versions import (
    fingerprint_delivery,
    newest_versions,
    version_order,
    get_upserts,
    deduplicate_offers,
)
from fareband.schemas import CATEGORY_COLUMNS, RAW_OFFER
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import read_offers, read_table

OFFERS = "offers"
CATEGORY_COUNTS = "category_counts"
COUNTED_DELIVERIES = "counted_deliveries"
CODE_BOOK = "code_book"


def merge_offer_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery into the job's offers table, handling corrections, duplicates and stale versions.

    The first run initializes the table from ``ticket_offers``. Each delivery then appends only its inserts
    and updates, as a new layer. ``outcome`` records how the latest delivery affected each offer.
    """
    table = LayeredTable.latest(OutputDir(spark, output_dir), OFFERS)
    if table.top is None:
        base_offers = read_offers(spark, data_dir)
        initial_metadata = {
            "feed_seq": F.lit(None).cast("long"),
            "outcome": F.lit("kept"),
            "delivery_no": F.lit(0),
        }
        table = table.with_layer(
            deduplicate_offers(base_offers).withColumns(initial_metadata),
            base_offers.count(),
            deliveries=[],
        )

    feed = read_table(spark, data_dir, "offer_feed")
    fingerprint = fingerprint_delivery(feed)
    applied_deliveries = table.top.notes["deliveries"]
    if fingerprint not in applied_deliveries:
        applied_deliveries = [*applied_deliveries, fingerprint]
        upserts = get_upserts(feed, reduce(DataFrame.unionByName, table.layers()))
        layer = upserts.withColumn("delivery_no", F.lit(len(applied_deliveries)))
        table = table.with_layer(layer, feed.count(), deliveries=applied_deliveries)
    outcome = F.when(
        F.col("delivery_no") == len(applied_deliveries), F.col("outcome")
    ).otherwise("kept")
    return table.current().select(*RAW_OFFER.names, outcome.alias("outcome"))


def merge_column_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored category counts of the clean offers from a delivery.

    For each delivered id, the previous version is subtracted and the current version is added.
    The delivered versions are persisted in a few layers with only the required columns, since a
    later delivery may update them again.
    """
    out = OutputDir(spark, output_dir)
    base_offers = _select_count_columns(
        read_offers(spark, data_dir).withColumn("feed_seq", F.lit(None).cast("long"))
    )
    if out.latest(CATEGORY_COUNTS) is None:
        distinct_offers = (
            base_offers.filter("is_clean").select("id", *CATEGORY_COLUMNS).distinct()
        )
        initial_counts = count_by(
            unpivot_categories(distinct_offers), "column_name", "category"
        ).withColumnRenamed("n", "n_before")
        out.write(
            CATEGORY_COUNTS,
            initial_counts.withColumn("n_after", F.col("n_before")),
            deliveries=[],
            top=None,
        )

    feed = read_table(spark, data_dir, "offer_feed")
    fingerprint = fingerprint_delivery(feed)
    metadata = out.require(CATEGORY_COUNTS).notes
    if fingerprint not in metadata["deliveries"]:
        # The metadata records which layers the counts include, so a layer orphaned by a failed run is ignored.
        committed_top = metadata["top"] and out.version(
            COUNTED_DELIVERIES, metadata["top"]
        )
        history = LayeredTable(out, COUNTED_DELIVERIES, committed_top)
        incoming = checkpoint(newest_versions(_select_count_columns(feed)))
        new_top = history.with_layer(incoming, feed.count()).top
        deltas = _compute_count_deltas(
            reduce(DataFrame.unionByName, history.layers(), base_offers), incoming
        )
        counts = _apply_count_deltas(out.read(CATEGORY_COUNTS), deltas)
        out.write(
            CATEGORY_COUNTS,
            counts,
            deliveries=[*metadata["deliveries"], fingerprint],
            top=new_top.name,
        )
    return out.read(CATEGORY_COUNTS)


def extend_code_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a delivery's new stations, vehicle types and classes to the code book, preserving existing codes."""
    out = OutputDir(spark, output_dir)
    existing_codes = (
        out.read(CODE_BOOK)
        if out.latest(CODE_BOOK)
        else read_table(spark, data_dir, "code_book")
    )
    feed = read_table(spark, data_dir, "offer_feed").filter(is_clean())
    out.write(CODE_BOOK, CodeBook.from_table(existing_codes).extended_by(feed))
    return out.read(CODE_BOOK)


def _select_count_columns(versions: DataFrame) -> DataFrame:
    return versions.select(
        "id", "insert_date", "feed_seq", is_clean().alias("is_clean"), *CATEGORY_COLUMNS
    )


def _compute_count_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the categories of the incoming ids, with a ``change`` of -1 for the old state and +1 for the new."""
    state = F.struct("is_clean", *CATEGORY_COLUMNS)
    # For a skewed id, AQE splits the join partition and partial aggregation reduces the rows in each task.
    affected = filter_by_keys(
        existing, measure(incoming.select("id")), "left_semi"
    ).withColumn("known_since", version_order())
    return (
        affected.unionByName(incoming, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max_by(state, "known_since").alias("before"),
            F.max_by(state, version_order()).alias("after"),
        )
        .select(
            F.stack(F.lit(2), F.lit(-1), "before", F.lit(1), "after").alias(
                "change", "offer"
            )
        )
        .select("change", "offer.*")
        .filter("is_clean")
    )


def _apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    previous_counts = counts.select(
        "column_name", "category", F.col("n_after").alias("n_before"), "n_after"
    )
    return (
        previous_counts.union(
            unpivot_categories(deltas, "change").select(
                "column_name", "category", F.lit(0), "change"
            )
        )
        .groupBy("column_name", "category")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
        .filter((F.col("n_before") > 0) | (F.col("n_after") > 0))
    )


JOBS = (merge_offer_feed, merge_column_counts, extend_code_book)
