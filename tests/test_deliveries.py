"""Tests for incremental and idempotent processing of feed batches."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareband.operators.layers import LayeredTable
from fareband.plans import deliveries_sql
from fareband.plans.deliveries import (
    CATEGORY_COUNTS,
    OFFERS,
    extend_code_book,
    merge_column_counts,
    merge_offer_feed,
)
from fareband.sources.outputs import OutputDir
from tests.support import (
    assert_same_rows,
    offer,
    rows_of,
    run_sql,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="module")
def instalments(awkward_dir, tmp_path_factory) -> list[str]:
    """Write three copies of the edge-case tables, each with the next batch of the feed."""
    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in ("ticket_offers", "offer_feed", "code_book")
    }
    batches = (
        [row for row in tables["offer_feed"] if row["feed_seq"] // 150 == batch_id]
        for batch_id in range(3)
    )
    return [
        write_tables(tmp_path_factory.mktemp("part"), **tables | {"offer_feed": batch})
        for batch in batches
    ]


@pytest.mark.parametrize("deliveries", ["small", "large"])
def test_incremental_merge_matches_single_batch_merge(
    spark, request, awkward_dir, instalments, tmp_path, deliveries
):
    if deliveries == "large":
        request.getfixturevalue("nothing_is_small")
    for tables in (*instalments, instalments[0]):
        merged_df = merge_offer_feed(spark, tables, tmp_path)
    expected = run_sql(awkward_dir, deliveries_sql.MERGE_OFFER_FEED)
    assert_same_rows(merged_df.drop("outcome"), expected.drop_columns("outcome"))


@pytest.mark.usefixtures("nothing_is_small")
def test_merge_bounds_partition_size_with_skewed_keys(spark, tmp_path):
    existing = [offer(id) for id in [*range(1_600), *[7] * 2_500]]
    feed = [
        offer(id, price=float(n)) | {"feed_seq": n}
        for n, id in enumerate([*range(800, 2_400), *[9] * 500])
    ]
    tables = write_tables(tmp_path / "in", ticket_offers=existing, offer_feed=feed)
    with session_settings(spark, {"fareband.rowsPerTask": "200"}):
        merged_df = merge_offer_feed(spark, tables, tmp_path)
        assert (
            max(
                pq.read_metadata(file).num_rows
                for file in (tmp_path / OFFERS).rglob("*.parquet")
            )
            <= 250
        )
        assert (
            max(
                n_rows
                for _, n_rows in merged_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            <= 250
        )
        assert_same_rows(merged_df, run_sql(tables, deliveries_sql.MERGE_OFFER_FEED))


def test_small_partitions_do_not_change_merge_result(spark, awkward_dir):
    with session_settings(spark, {"fareband.rowsPerTask": "100"}):
        assert_same_rows(
            merge_offer_feed(spark, awkward_dir),
            run_sql(awkward_dir, deliveries_sql.MERGE_OFFER_FEED),
        )


def test_incremental_counts_match_full_recompute(
    spark, awkward_dir, instalments, tmp_path
):
    for tables in (*instalments, instalments[0]):
        counts_df = merge_column_counts(spark, tables, tmp_path)
    query = f"SELECT * EXCLUDE (n_before) FROM ({deliveries_sql.MERGE_COLUMN_COUNTS}) WHERE n_after > 0"
    assert_same_rows(
        counts_df.filter("n_after > 0").drop("n_before"), run_sql(awkward_dir, query)
    )


@pytest.mark.parametrize("job", [merge_offer_feed, merge_column_counts])
def test_replaying_a_batch_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, tmp_path).toArrow()
    assert_same_rows(job(spark, awkward_dir, tmp_path), first_result)


def test_rerun_applies_update_that_failed_before_commit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_write = OutputDir.write

    def fail_on_counts_update(out, name, df, **metadata):
        if name == CATEGORY_COUNTS and metadata["deliveries"]:
            raise ConnectionError
        original_write(out, name, df, **metadata)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(OutputDir, "write", fail_on_counts_update)
        merge_column_counts(spark, awkward_dir, tmp_path)
    expected = run_sql(awkward_dir, deliveries_sql.MERGE_COLUMN_COUNTS)
    assert_same_rows(merge_column_counts(spark, awkward_dir, tmp_path), expected)


def test_merge_writes_deltas_without_rewriting_base_layer(spark, tmp_path):
    existing = [offer(id) for id in range(2_000)]
    for batch in range(2):
        feed = [
            offer(id, price=7.0) | {"feed_seq": 10 * batch + offset}
            for offset, id in enumerate([batch, 5_000])
        ]
        merge_offer_feed(
            spark,
            write_tables(
                tmp_path / str(batch), ticket_offers=existing, offer_feed=feed
            ),
            tmp_path,
        )
    layer_sizes = [
        pq.read_table(layer).num_rows for layer in sorted((tmp_path / OFFERS).iterdir())
    ]
    assert layer_sizes == [2_000, 2, 3]


def test_compaction_bounds_layer_count(spark, tmp_path):
    table = LayeredTable.latest(OutputDir(spark, tmp_path), "versions")
    for batch in range(20):
        batch_df = spark.range(batch, 30, 1, 1).withColumns(
            {"insert_date": F.lit(0), "feed_seq": F.lit(batch)}
        )
        table = table.with_layer(batch_df, weight=30 - batch)
        assert len(table.layers()) <= 5
    assert rows_of(table.current().select("id", "feed_seq")) == [
        (id, min(id, 19)) for id in range(30)
    ]


def test_code_book_is_append_only(spark, instalments, tmp_path):
    snapshots = [
        rows_of(extend_code_book(spark, tables, tmp_path))
        for tables in (*instalments, instalments[-1])
    ]
    for earlier, later in zip(snapshots, snapshots[1:]):
        assert [row[:3] for row in later if not row[3]] == [row[:3] for row in earlier]
    assert len(snapshots[-1]) == len(snapshots[-2])
