"""Tests that streaming results are independent of arrival order, batch boundaries and crashes."""

import random
import shutil
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fareband.plans.csv_exchange_sql import INGEST_OFFER_CSV, QUARANTINE_OFFER_CSV
from fareband.schemas import TABLES
from fareband.sources.outputs import OutputDir
from fareband.streaming import models
from fareband.streaming.current_offers import CurrentOffers
from tests.support import assert_same_rows, offer, rows_of, utc, write_rows


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        output_dir.glob("stream_progress/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_state_store_defaults_to_rocksdb(spark, awkward_dir, tmp_path):
    first_result = models.stream_weekly_model_accuracy(
        spark, awkward_dir, tmp_path
    ).toArrow()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    suffixes = {path.suffix for path in tmp_path.glob("stream_progress/*/state/*/*/*")}
    assert ".changelog" in suffixes and ".delta" not in suffixes
    assert_same_rows(
        models.stream_weekly_model_accuracy(spark, awkward_dir, tmp_path), first_result
    )


def test_upsert_keeps_latest_offers_and_old_versions_are_cleaned_up(spark, tmp_path):
    rng = random.Random(11)
    table = CurrentOffers(OutputDir(spark, tmp_path), "offers")
    latest_by_id = {}
    for batch_id in range(23):
        batch = [
            offer(
                rng.randrange(12),
                price=rng.choice([0.0, 5.0, 9.0]),
                insert_date=utc(2024, 1, rng.randint(1, 9)),
            )
            | {"feed_seq": 3 * batch_id + offset}
            for offset in range(3)
        ]
        for row in batch:
            sort_key = (row["insert_date"], row["feed_seq"], row["price"])
            latest_by_id[row["id"]] = max(
                latest_by_id.get(row["id"], sort_key), sort_key
            )
        write_rows(tmp_path / "batches" / f"{batch_id}.parquet", "offer_feed", batch)
        table.upsert(
            spark.read.schema(TABLES["offer_feed"]).parquet(
                f"{tmp_path}/batches/{batch_id}.parquet"
            )
        )
        table.out.discard_own_old_versions("offers")

        expected = sorted(
            (id, feed_seq, price)
            for id, (_, feed_seq, price) in latest_by_id.items()
            if price
        )
        assert rows_of(table.read().select("id", "feed_seq", "price")) == expected
    assert len(table.out.require("offers").notes["builds_on"]) == 3
    assert len(list((tmp_path / "offers").iterdir())) < 15
