"""Serializes and parses WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_COMPRESSION_LEVEL = 3


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or a record does not match its digest."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names."""

    headers: dict[str, str]
    block: bytes


def format_digest_header(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest_header(header: str | None) -> str | None:
    """Parse a base32 or hex SHA-1 digest header into hex. Return None if missing or not SHA-1."""
    algorithm, _, value = (header or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    computed_headers = {
        "WARC-Block-Digest": format_digest_header(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = {**headers, **computed_headers}.items()
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    )
    record = f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed stream.

    Blocks are read by ``Content-Length``, so they can contain arbitrary bytes.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode(errors="replace")
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} is cut short"
            )
        expected_digest = parse_digest_header(headers.get("warc-block-digest"))
        if expected_digest and expected_digest != hashlib.sha1(block).hexdigest():
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} fails its digest"
            )
        yield Record(headers, block)
