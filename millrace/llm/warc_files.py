"""Executor-side file I/O for the WARC jobs. Records are streamed one at a time and files are written atomically."""

import gzip
import hashlib
import io
import json
import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
RECORD_END = b"\r\n\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_BUFFER_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not in WARC format."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: its raw header, parsed header fields with lowercased names, and content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop URIs leave non-ASCII characters unescaped and use the s3a:// scheme for S3.
    return FileSystem.from_uri(
        quote(uri, safe=string.punctuation).replace("s3a://", "s3://", 1)
    )


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    fs, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    file = fs.open_output_stream(temp_path, compression=None, buffer_size=_BUFFER_BYTES)
    try:
        with file:
            yield file
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, unfolding indented continuation lines."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in lines if colon}


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into header fields and body. Accepts bare LF line endings, which some servers send."""
    header, *body = _HEADER_END.split(block, maxsplit=1)
    return parse_header_fields(header), b"".join(body)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    # A corrupt header can declare any length, so read in chunks rather than allocating it all up front.
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _BUFFER_BYTES))):
            raise CorruptArchiveError("the last record is cut off")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_next_record(stream: BinaryIO) -> WarcRecord | None:
    while (first_line := stream.readline(_BUFFER_BYTES)).isspace():
        continue
    if not first_line:
        return None
    if not first_line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {first_line[:20]!r}")
    lines = [first_line]
    while lines[-1].strip(b"\r\n"):
        lines.append(stream.readline())
    header = b"".join(lines)
    fields = parse_header_fields(header)
    if not lines[-1] or not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a header is cut off or has no Content-Length")
    return WarcRecord(
        header, fields, _read_block(stream, int(fields["content-length"]))
    )


def read_gzip_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the WARC records in a gzip stream, regardless of gzip member boundaries."""
    try:
        with gzip.GzipFile(fileobj=file, mode="rb") as stream:
            while record := _read_next_record(stream):
                yield record
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def write_single_gzip_stream(uri: str, chunks: Iterable[bytes], level: int) -> None:
    """Write serialized records as a single gzip stream."""
    with (
        _atomic_write(uri) as file,
        gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
    ):
        for chunk in chunks:
            stream.write(chunk)


def normalise_archive(source: str, folder: str, level: int, salvage: bool) -> dict:
    """Decompress an archive once, rewrite each record as its own gzip member, and write a sidecar index."""
    stem = posixpath.basename(source).removesuffix(ARCHIVE_SUFFIX)
    archive = f"{folder}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}{ARCHIVE_SUFFIX}"
    fs, path = _resolve_filesystem(source)
    offset, n_records, error_message = 0, 0, None
    # The index is committed last, so it never exists without its archive.
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as source_file,
        _atomic_write(archive + INDEX_SUFFIX) as index_file,
        _atomic_write(archive) as archive_file,
    ):
        try:
            for record in read_gzip_records(source_file):
                member = gzip.compress(
                    record.head + record.block + RECORD_END, level, mtime=0
                )
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_type": record.fields.get("warc-type"),
                    "record_id": record.fields.get("warc-record-id"),
                    "url": record.fields.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                offset, n_records = offset + len(member), n_records + 1
        except CorruptArchiveError as error:
            if not salvage:
                raise CorruptArchiveError(
                    f"{source}, after {n_records} records: {error}"
                ) from error
            error_message = str(error)
    return {
        "source": source,
        "archive": archive,
        "n_records": n_records,
        "n_bytes": offset,
        "damage": error_message,
    }


def read_members(archive: str, offset: int, length: int) -> Iterator[WarcRecord]:
    """Read the records in a byte range aligned to gzip member boundaries."""
    fs, path = _resolve_filesystem(archive)
    with fs.open_input_file(path) as file:
        members = file.read_at(length, offset)
    return read_gzip_records(io.BytesIO(members))
