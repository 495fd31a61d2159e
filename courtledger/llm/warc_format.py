"""Chunked reader for the records of a WARC stream."""

import hashlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
DIGEST_LABEL = "sha256:"

_MAX_HEADER_BYTES = 1 << 25


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative payload length and SHA-256 including this chunk.

    WARC and HTTP headers are set only on the ``last`` chunk of a record. Header names are lowercased.
    """

    record_id: str
    chunk_no: int
    last: bool
    data: bytes
    bytes_so_far: int
    sha256_so_far: str
    headers: dict[str, str] | None
    http_headers: dict[str, str] | None


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield one or more chunks per record. Raises ``ValueError`` for a truncated or corrupt record."""
    while version := stream.readline(64):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"A record starts with {version!r}")
        headers, _ = _read_headers(stream, _MAX_HEADER_BYTES)
        record_id = headers.get("warc-record-id")
        content_length = headers.get("content-length", "")
        if not record_id or not content_length.isdecimal():
            raise ValueError("A record lacks its id or its length")
        remaining_bytes = int(content_length)
        http_headers = {}
        if headers.get("content-type", "").startswith("application/http"):
            http_headers, header_bytes = _read_headers(
                stream, min(remaining_bytes, _MAX_HEADER_BYTES)
            )
            remaining_bytes -= header_bytes
        yield from _read_payload_chunks(
            stream, remaining_bytes, chunk_bytes, record_id, headers, http_headers
        )


def _read_payload_chunks(
    stream: BinaryIO,
    size: int,
    chunk_bytes: int,
    record_id: str,
    headers: dict,
    http_headers: dict,
) -> Iterator[Chunk]:
    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if (
            len(data) < end - start
            or end == size
            and stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise ValueError(f"Record {record_id} is not as long as it says")
        digest.update(data)
        if end < size:
            yield Chunk(
                record_id, chunk_no, False, data, end, digest.hexdigest(), None, None
            )
        elif _has_digest_mismatch(headers, digest.hexdigest()):
            raise ValueError(f"Record {record_id} does not match its digest")
        else:
            yield Chunk(
                record_id,
                chunk_no,
                True,
                data,
                end,
                digest.hexdigest(),
                headers,
                http_headers,
            )


def _has_digest_mismatch(headers: dict[str, str], sha256: str) -> bool:
    """Return whether a record with a complete payload declares a hex SHA-256 digest other than ``sha256``."""
    expected = headers.get("warc-payload-digest", "").lower()
    actual = DIGEST_LABEL + sha256
    is_complete = headers.get("warc-type") != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    return (
        is_complete
        and expected.startswith(DIGEST_LABEL)
        and len(expected) == len(actual)
        and expected != actual
    )


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``max_bytes``, and return them with the number of bytes read."""
    headers, name, bytes_read = {}, None, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.rstrip(b"\r\n").decode(errors="replace")
        if not text:
            break
        raw_name, colon, value = text.partition(":")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip(" \t")
        elif colon and " " not in raw_name:
            name = raw_name.lower()
            headers[name] = value.strip(" \t")
    return headers, bytes_read
