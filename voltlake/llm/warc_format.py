"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# The only revisit profile that is written: the payload is identical to an earlier response's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"
MAX_LINE_BYTES = 1024**2


def build_gzip_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek to any record."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return gzip_compress(header_bytes + block + BLANK_LINE)


def gzip_compress(data: bytes) -> bytes:
    """Compress the data into a single gzip member."""
    return zlib.compress(data, zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield the headers and content block of each record in an uncompressed stream.

    Headers are keyed by lowercase name. A malformed or truncated record raises a ValueError.
    """
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {line[:40]!r}")
        headers = _parse_headers(stream)
        length = headers.get("content-length", [""])[0]
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError("A record has no length or is cut short")
        yield headers, block


def _parse_headers(stream: BinaryIO) -> dict[str, list[str]]:
    headers, values = {}, [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = headers.setdefault(name.lower(), [])
            values.append(value.strip())
    return headers
