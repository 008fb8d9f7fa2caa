"""Deduplication and upserts for the offer versions in incoming deliveries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import total
from fareband.operators.counts import count_by
from fareband.operators.lookups import filter_by_keys
from fareband.operators.sizing import (
    repartition_by_row_limit,
    materialize,
    measure,
    task_row_limit,
)

# Skew detection: the rows to sample per task, and the sample count at which an id is treated as a hot key.
_SAMPLED_PER_TASK, _FLOOD_FROM = 200, 10


def version_order() -> Column:
    """Return the sort key for offer versions: ``insert_date``, then ``feed_seq``, both with nulls first.

    Stored rows have no ``feed_seq``, so an incoming row with the same date takes precedence.
    """
    return F.struct("insert_date", "feed_seq")


def newest_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row for each ``id``, with any named aggregates over all rows for that id.

    Uses an aggregation rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [column for column in versions.columns if column != "id"]
    latest = F.max_by(F.struct(*value_columns), version_order()).alias("_newest")
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        versions.groupBy("id")
        .agg(latest, *extra_aggs)
        .select("id", "_newest.*", *aggregates)
    )


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest row per id across both inputs, with ``outcome`` ``inserted``, ``updated`` or ``kept``."""
    is_existing = F.isnull("feed_seq")
    versions = existing.unionByName(incoming, allowMissingColumns=True)
    latest = newest_versions(versions, was_stored=F.bool_or(is_existing))
    outcome = (
        F.when(is_existing, "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return latest.select(*existing.columns, outcome.alias("outcome"))


def get_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that supersede all ``existing`` versions, with ``outcome`` ``inserted`` or ``updated``.

    ``existing`` should have only a few versions per id, and only its ``id``, ``insert_date`` and ``feed_seq`` are
    read. If ``incoming`` is small, only existing rows with a matching id are shuffled.
    """
    versions = existing.select("id", "insert_date", "feed_seq")
    incoming_ids = measure(incoming.select("id"))
    n_rows = incoming.count()
    if incoming_ids.is_small:
        versions = filter_by_keys(versions, incoming_ids, "left_semi")
    else:
        n_rows += existing.count()
    max_versions = (
        repartition_by_row_limit(versions, n_rows, "id")
        .groupBy("id")
        .agg(F.max(version_order()).alias("_best_rival"))
    )
    latest = _reduce_by_id(incoming, n_rows, newest_versions).join(
        max_versions.hint("merge"), "id", "left"
    )
    is_new = F.isnull("_best_rival")
    outcome = F.when(is_new, "inserted").otherwise("updated")
    return latest.filter(is_new | (version_order() > F.col("_best_rival"))).select(
        *incoming.columns, outcome.alias("outcome")
    )


def deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate by id, assuming rows that share an id are identical. If few ids repeat, shuffle only their rows."""
    n_rows = offers.count()
    unit_counts = offers.select("id", F.lit(1).alias("n"))
    counts = _reduce_by_id(
        unit_counts, n_rows, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    duplicates = materialize(counts.filter(F.col("n") > 1))
    if not duplicates.is_small:
        return _reduce_by_id(offers, n_rows, DataFrame.distinct)
    duplicate_ids = duplicates.narrowed(duplicates.frame.select("id"))
    n_duplicates = duplicates.frame.agg(total("n")).first()[0]
    deduplicated = _reduce_by_id(
        filter_by_keys(offers, duplicate_ids, "left_semi"),
        n_duplicates,
        DataFrame.distinct,
    )
    return filter_by_keys(offers, duplicate_ids, "left_anti").union(deduplicated)


def fingerprint_delivery(delivery: DataFrame) -> str:
    """Compute a content hash of a delivery that is independent of file layout and row order."""
    row_hash = F.xxhash64(*delivery.columns).cast("decimal(38, 0)")
    n_rows, hash_sum = delivery.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def _reduce_by_id(
    df: DataFrame, n_rows: int, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate by id in partitions of bounded size. ``reduce_fn`` must be safe to reapply to its own output.

    Hot keys are pre-aggregated before repartitioning to avoid skew. They are detected by sampling, which never
    affects the result.
    """
    row_limit = task_row_limit(df.sparkSession)
    if n_rows > row_limit:
        sampled = df.select("id").sample(
            min(_SAMPLED_PER_TASK / row_limit, 1.0), seed=0
        )
        hot_keys = materialize(
            count_by(sampled, "id").filter(F.col("n") >= _FLOOD_FROM).select("id")
        )
        if hot_keys.n_bytes:
            df = filter_by_keys(df, hot_keys, "left_anti").unionByName(
                reduce_fn(filter_by_keys(df, hot_keys, "left_semi"))
            )
    return reduce_fn(repartition_by_row_limit(df, n_rows, "id"))
