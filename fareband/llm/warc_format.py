"""The records of a WARC file (ISO 28500), and the file access that tasks need for them."""

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_BYTES = 1024**2
_MAX_HEADER_BYTES = 64 * 1024**2


class CorruptArchiveError(ValueError):
    """The bytes at hand are not a whole WARC record."""


def header_bytes(first_line: str, fields: Mapping[str, object]) -> bytes:
    """A WARC or HTTP header with the fields that are not None, and the empty line after it."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + RECORD_END


def record_bytes(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        header_bytes("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + RECORD_END
    )


def header_fields(header: bytes) -> dict[str, str]:
    """The fields after a header's first line, by their names in lower case."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def read_header(stream: BinaryIO) -> bytes:
    """The next record's header up to and with its empty line; no bytes at the end of the stream."""
    while (header := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if header and not header.startswith(b"WARC/"):
        raise CorruptArchiveError("A record does not start with a WARC version.")
    while header and not header.endswith((RECORD_END, b"\n\n")):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise CorruptArchiveError("A record's header does not end.")
        header += line
    return header


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """The block after a header, in chunks, so that a record of any size needs little memory."""
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record has no valid Content-Length.")
    missing = int(fields["content-length"])
    while missing:
        if not (chunk := stream.read(min(missing, _CHUNK_BYTES))):
            raise CorruptArchiveError("A record is shorter than its Content-Length.")
        missing -= len(chunk)
        yield chunk


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_file(uri: str) -> BinaryIO:
    """A file's raw bytes, from a shared disk, HDFS or an object store."""
    system, path = _resolve_filesystem(uri)
    return system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[BinaryIO]:
    """Write a file that gets its name only when it is whole, so that a lost or repeated task does no harm."""
    system, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    system.create_dir(folder)
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    system.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, is_uri, rest = uri.partition(":/")
    if not is_uri:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else uri)
