"""Write pages to WARC files, make whole-file gzip archives seekable, and read records by index.

An archive compressed as a single gzip stream is compact but not splittable: one task must read it sequentially.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member, with a sidecar index
of their offsets. This allows parallel random access to the records.

Tasks access the files directly, so directories must be on storage shared by all executors. Each call writes to a
new subdirectory and never modifies or deletes existing files.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareband.llm.staging import skew_aware_join, checkpoint_frame, materialise
from fareband.llm.warc_format import (
    IDENTICAL_PAYLOAD,
    RECORD_END,
    CorruptArchiveError,
    header_bytes,
    header_fields,
    new_file,
    open_file,
    read_block,
    read_header,
    record_bytes,
    sha1_base32,
)

INDEX_SUFFIX = ".idx"
_INDEX_ENTRY_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_ARCHIVE_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_BATCH_BYTES = 8 * 1024**2
_MAX_TASKS = 100_000
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class NormalisedArchives(NamedTuple):
    """``archives`` has ``(source, path, n_records, error)`` per file; ``index`` has sidecar entries with ``path``."""

    archives: DataFrame
    index: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1024**3,
) -> DataFrame:
    """Write one record per row of ``pages`` to whole-file gzip archives, and return ``(path, n_records)`` for each.

    ``pages`` requires an integer ``page_id``, a ``url`` and an ``html`` column; other columns are ignored. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a ``response``, and the rest
    become ``revisit`` records that refer to it. Archives roll over after ``archive_bytes`` uncompressed bytes.

    A null ``html`` becomes an empty payload, and long payloads are never truncated. A null ID or URL is omitted from
    the header; spaces and control characters in URLs are percent-encoded. A page without an ID is never referenced by
    a revisit, and duplicate rows each produce a record of the same type. Empty input produces no archives.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    by_content = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    pages_to_write = skew_aware_join(
        pages, materialise(originals), ["content"], "left"
    ).select("page_id", "url", "payload", "original")
    run_dir = _unique_folder_path(output_dir, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _page_record(date=date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            path = f"{run_dir}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            n_records = _write_gzip_archive(
                chain([first_record], records), path, archive_bytes
            )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    return checkpoint_frame(
        pages_to_write.mapInArrow(write_partition, "path string, n_records bigint")
    )


def normalise_archives(archives: DataFrame, output_dir: str) -> NormalisedArchives:
    """Rewrite each WARC file in the ``path`` column with one gzip member per record and a sidecar index.

    Sources may be single-member gzip, multi-member gzip or uncompressed. Record order, headers and blocks are
    preserved. The index ``<archive>.idx`` has one JSON line per record, with the member's ``offset`` and ``length``.

    For a corrupt source, complete records before the corruption are retained and ``error`` describes the failure.
    Null paths are skipped, duplicate paths are read once, and empty input returns empty DataFrames.
    """
    sources = materialise(archives.select("path").dropna().distinct()).frame
    run_dir = _unique_folder_path(output_dir, "normalised")
    n_sources = sources.count()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _normalise_archive(path, run_dir)
                    for path in batch["path"].to_pylist()
                ],
                _ARCHIVE_SCHEMA,
            )

    partitioned = sources.repartitionByRange(min(max(n_sources, 1), _MAX_TASKS), "path")
    manifest = checkpoint_frame(
        partitioned.mapInArrow(normalise_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
    )
    spark = archives.sparkSession
    if n_sources:
        entries = spark.read.json(
            run_dir,
            _INDEX_ENTRY_SCHEMA,
            mode="FAILFAST",
            pathGlobFilter=f"*{INDEX_SUFFIX}",
        )
    else:
        entries = spark.createDataFrame([], _INDEX_ENTRY_SCHEMA)
    return NormalisedArchives(
        manifest,
        entries.withColumn("path", F.concat(F.lit(f"{run_dir}/"), "archive")).drop(
            "archive"
        ),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records at ``(path, offset, length)`` for any subset of index entries.

    Returns ``(page_id, url, record_type, record_id, refers_to, payload, payload_bytes, payload_digest)``. The size and
    base32 SHA-1 digest are computed from the payload. A revisit record has no payload and reports the size and digest
    of the original response, whose page ID is in ``refers_to``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for path, entries in groupby(
            (entry for batch in batches for entry in batch.to_pylist()),
            itemgetter("path"),
        ):
            with open_file(path) as archive:
                for entry in entries:
                    record = zlib.decompress(
                        archive.read_at(entry["length"], entry["offset"]), _GZIP_WINDOW
                    )
                    records.append(_parse_record(record))
                    if (n_bytes := n_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return index.select("path", "offset", "length").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _unique_folder_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = header_bytes(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not is_revisit:
        return record_bytes(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original,
    }
    return record_bytes(fields | revisit_fields, http_header)


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record ID so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _write_gzip_archive(records: Iterator[bytes], path: str, archive_bytes: int) -> int:
    """Write records until the uncompressed size reaches ``archive_bytes``, and return the record count."""
    n_records = n_bytes = 0
    with new_file(path) as file, gzip.GzipFile(
        "", "wb", _COMPRESSION_LEVEL, file, mtime=0
    ) as stream:
        for record in records:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
            if n_bytes >= archive_bytes:
                break
    return n_records


def _normalise_archive(source: str, output_dir: str) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{xxhash.xxh3_64_hexdigest(source)}-{stem}.warc.gz"
    result = {
        "source": source,
        "path": f"{output_dir}/{name}",
        "n_records": 0,
        "error": None,
    }
    # Close the index last so that it never exists without its archive.
    with new_file(result["path"] + INDEX_SUFFIX) as index, new_file(
        result["path"]
    ) as archive:
        with open_file(source) as file:
            try:
                for entry in _copy_as_gzip_members(_open_decompressed(file), archive):
                    index.write(f"{json.dumps({'archive': name} | entry)}\n".encode())
                    result["n_records"] += 1
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                result["error"] = str(exc)
    return result


def _open_decompressed(file: BinaryIO) -> BinaryIO:
    stream = io.BufferedReader(file, _BATCH_BYTES)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek().startswith(_GZIP_MAGIC)
        else stream
    )


def _copy_as_gzip_members(stream: BinaryIO, archive: BinaryIO) -> Iterator[dict]:
    """Write each record as a separate gzip member once it has been fully read, and yield its index entry."""
    offset = 0
    while header := read_header(stream):
        fields = header_fields(header)
        compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WINDOW)
        compressed = [
            compressor.compress(chunk)
            for chunk in chain([header], read_block(stream, fields), [RECORD_END])
        ]
        length = sum(
            archive.write(part) for part in (*compressed, compressor.flush()) if part
        )
        yield {
            "offset": offset,
            "length": length,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }
        offset += length


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = header_fields(read_header(stream))
    http_header = b""
    payload = b"".join(read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
    metadata = {
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
    }
    if metadata["record_type"] != "revisit":
        return metadata | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
        }
    declared_digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    declared_bytes = _parse_int(header_fields(http_header).get("content-length"))
    return metadata | {
        "payload_bytes": declared_bytes,
        "payload_digest": declared_digest,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
