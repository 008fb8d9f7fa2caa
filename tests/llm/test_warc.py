"""Tests for writing, normalising and reading WARC archives, cross-checked with the standard library."""

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from fareband.llm.queries import warc_round_trip
from fareband.llm.tables import read_corpus_table
from fareband.llm.warc import (
    INDEX_SUFFIX,
    normalise_archives,
    read_records,
    write_archives,
)
from fareband.llm.warc_format import record_bytes
from fareband.sources.tables import create_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_test_data_dir, rows_of

# A synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é"


def make_pages_df(spark, rows):
    return create_dataframe(spark, rows, "page_id bigint, url string, html string")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def members(data: bytes) -> list[bytes]:
    decompressed_members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        decompressed_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed_members


def test_round_trip_preserves_sample_pages(spark):
    data_dir = get_test_data_dir("sf0.01")
    payloads = {
        row.page_id: row.html.encode()
        for row in read_corpus_table(spark, data_dir, "pages").collect()
    }
    min_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    assert rows_of(warc_round_trip(spark, data_dir)) == [
        (
            (page_id, len(body), digest(body), "response", None)
            if min_id_by_payload[body] == page_id
            else (page_id, len(body), digest(body), "revisit", min_id_by_payload[body])
        )
        for page_id, body in sorted(payloads.items())
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_splits_single_gzip_stream_into_indexed_members(spark, tmp_path):
    rows = [
        (
            page_id,
            f"http://example.org/{page_id}",
            WARC_LIKE_PAYLOAD * (page_id % 3 and page_id),
        )
        for page_id in range(60)
    ]
    archives_df = write_archives(
        make_pages_df(spark, rows).repartition(3),
        str(tmp_path / "a b"),
        archive_bytes=5000,
    )
    normalised = normalise_archives(archives_df, tmp_path.as_uri())
    assert normalised.archives.count() > 4
    for source, path, n_records, error in normalised.archives.collect():
        (stream,), path = members(Path(source).read_bytes()), path.removeprefix(
            "file://"
        )
        data, entries = Path(path).read_bytes(), map(
            json.loads, Path(path + INDEX_SUFFIX).read_text().splitlines()
        )
        records = [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in entries
        ]
        assert (records, b"".join(records), len(records), None) == (
            members(data),
            stream,
            n_records,
            error,
        )

    assert (
        read_records(normalised.index)
        .filter("record_type = 'revisit' AND refers_to = 0")
        .count()
        == 19
    )
    single_record_df = read_records(
        normalised.index.filter("url = 'http://example.org/7'")
    )
    assert rows_of(single_record_df.select("page_id", "payload")) == [
        (7, WARC_LIKE_PAYLOAD.encode() * 7)
    ]


def test_handles_external_and_corrupt_archives(spark, tmp_path):
    records = [
        record_bytes({"WARC-Type": "resource"}, bytes(range(256)) * size)
        for size in (0, 1, 9000)
    ]
    # The last three are deliberately corrupted for the test.
    contents = {
        "plain.warc": b"".join(records),
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "empty.warc.gz": b"",
        "cut.warc.gz": gzip.compress(b"".join(records))[:-500],
        "short.warc": b"".join(records)[:-500],
        "other.txt": b"no archive",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths_df = create_dataframe(
        spark,
        [*[(str(tmp_path / name),) for name in contents] * 2, (None,)],
        "path string",
    )
    normalised = normalise_archives(paths_df, str(tmp_path))
    outcomes = {
        Path(row.source).name: (row.n_records, bool(row.error))
        for row in normalised.archives.collect()
    }
    assert outcomes == dict(
        zip(
            contents,
            [(3, False), (3, False), (0, False), (2, True), (2, True), (0, True)],
        )
    )
    size_counts_df = read_records(normalised.index).groupBy("payload_bytes").count()
    assert dict(size_counts_df.collect()) == {0: 4, 256: 4, 2_304_000: 2}
    assert all(
        (tmp_path / name).read_bytes() == content for name, content in contents.items()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    long_html = "é" * 3_000_000
    rows = [
        (-1, "http://a/ b\r\nWARC-Type: x", long_html),
        (2, None, long_html),
        (None, "u", long_html),
        (3, "u", None),
        (4, "u", ""),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*rows, (5, "u", "x"), (5, "u", "x")]),
        "payload",
        "original",
    )
    archives_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=1)
    records_df = read_records(normalise_archives(archives_df, str(tmp_path)).index)
    assert rows_of(
        records_df.select(
            "page_id",
            "url",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
        )
    ) == [
        (None, "u", "revisit", -1, 6_000_000, digest(long_html.encode())),
        (
            -1,
            "http://a/%20b%0D%0AWARC-Type:%20x",
            "response",
            None,
            6_000_000,
            digest(long_html.encode()),
        ),
        (2, None, "revisit", -1, 6_000_000, digest(long_html.encode())),
        (3, "u", "response", None, 0, digest(b"")),
        (4, "u", "response", None, 0, digest(b"")),
        *[(5, "u", "response", None, 1, digest(b"x"))] * 2,
    ]


def test_empty_table(spark, tmp_path):
    archives_df = write_archives(make_pages_df(spark, []), str(tmp_path))
    assert (
        archives_df.isEmpty()
        and read_records(normalise_archives(archives_df, str(tmp_path)).index).isEmpty()
    )
