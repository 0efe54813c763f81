"""Write web pages to WARC archives as request, response or revisit, and metadata records."""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.literals import named_column
from voltlake.llm.batches import iter_chunk_slices, map_batches
from voltlake.llm.frames import skew_join_groups, get_shuffle_partitions
from voltlake.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    gzip_compress,
    build_gzip_record,
)
from voltlake.runtime import materialize
from voltlake.storage import filesystem

ARCHIVE_SUFFIX = ".warc.gz"
PAGE_ID_FIELD = "page-id"
UNKNOWN_URI = "about:blank"
REPEATS_AT_ONCE = 10_000
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
CONTENT_TYPES = {
    "request": "application/http; msgtype=request",
    "response": "application/http; msgtype=response",
    "metadata": "application/warc-fields",
}
RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captures_per_archive: int = 20_000,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one capture per page to ``.warc.gz`` files in a new directory.

    The payload is the page's UTF-8 encoded HTML, with no size limit; null HTML is written as an
    empty payload. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the smallest id is stored as a response and the rest as revisits that refer to it. Null
    ids sort last, and ties are broken by URL. The page id is stored in the metadata record. A null
    URL becomes 'about:blank', and characters not allowed in a URL are percent-encoded.

    Duplicate rows are indexed and written as separate captures, so all but the first can be
    revisits. Record ids are derived from the page id, URL, payload and duplicate index, so they
    are unique and a retried task writes the same records. An empty input produces an archive with
    no records. Other columns are ignored.
    """
    payload = F.coalesce(
        named_column(html_column).cast("string").cast("binary"), F.lit(b"")
    )
    df = pages.select(
        named_column(id_column).alias("page_id"),
        F.coalesce(
            F.make_valid_utf8(named_column(url_column)), F.lit(UNKNOWN_URI)
        ).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    df = _add_duplicate_index(df)
    page_key = F.struct(
        F.col("page_id").isNull().alias("unnamed"), "page_id", "url", "repeat"
    )
    originals = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    captures = skew_join_groups(
        df, materialize(originals), "digest", "copies", "left"
    ).select(
        page_key.alias("page"),
        "payload",
        "digest",
        F.when(F.col("original") != page_key, F.col("original")).alias("original"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    # Spark's text writer commits safely on any file system and writes string bytes unchanged. It
    # always appends a line separator, so each row omits its final NUL byte and lineSep restores it.
    lines = map_batches(
        captures, partial(_serialize_capture_batches, date), "line binary"
    )
    writer = lines.select(F.col("line").cast("string")).write
    writer.option("maxRecordsPerFile", captures_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    filesystem.change_file_extensions(
        pages.sparkSession, output_dir, ".txt", ARCHIVE_SUFFIX
    )


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``repeat``, a zero-based index within each group of identical rows.

    Payloads are shuffled only for pages that share an id and URL. Identical rows are aggregated
    before the shuffle and exploded again in chunks, so no single task holds every copy of a
    heavily duplicated row.
    """
    first_index = F.lit(0).cast("bigint")
    hashed_df = df.withColumn("name", F.xxhash64("page_id", "url"))
    key_counts = hashed_df.groupBy("name").agg(F.count("*").alias("listings"))
    duplicate_keys = materialize(key_counts.filter(F.col("listings") > 1))
    if duplicate_keys.isEmpty():
        return df.withColumn("repeat", first_index)
    joined_df = skew_join_groups(hashed_df, duplicate_keys, "name", "listings", "left")
    unique_df = joined_df.filter(F.col("listings").isNull()).select(
        *df.columns, first_index.alias("repeat")
    )
    chunk_end = F.least(F.col("start") + REPEATS_AT_ONCE, "count") - 1
    return unique_df.unionByName(
        joined_df.filter(F.col("listings").isNotNull())
        .groupBy(df.columns)
        .count()
        .withColumn(
            "start", F.explode(F.expr(f"sequence(0L, count - 1, {REPEATS_AT_ONCE})"))
        )
        .repartition(
            get_shuffle_partitions(df.sparkSession), "page_id", "url", "digest", "start"
        )
        .select(*df.columns, F.explode(F.sequence("start", chunk_end)).alias("repeat"))
    )


def _serialize_capture_batches(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["payload"]):
            captures = (
                _serialize_capture(date, **row) for row in batch[chunk].to_pylist()
            )
            # A gzip member ends with the high byte of its uncompressed size, which is zero below
            # 16 MiB. If it is nonzero, append an empty member so the capture still ends in NUL.
            terminated = (
                members + gzip_compress(b"") if members[-1] else members
                for members in captures
            )
            yield pa.record_batch(
                {"line": pa.array([line[:-1] for line in terminated], pa.binary())}
            )


def _serialize_capture(
    date: str, page: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    page_id = page["page_id"]
    uri = quote(page["url"], URI_PUNCTUATION)

    def build_record(
        record_type: str, block: bytes, extra_headers: dict[str, str]
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(record_type, page, digest),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": CONTENT_TYPES[record_type],
        }
        return build_gzip_record(headers | extra_headers, block)

    host, _, path = uri.partition("#")[0].split("://", 1)[-1].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_headers = RESPONSE_HEAD.format(length=len(payload)).encode()
    metadata = (
        b""
        if page_id is None
        else f"{PAGE_ID_FIELD}: {quote(str(page_id))}\r\n".encode()
    )
    link_headers = {"WARC-Concurrent-To": _make_record_id("response", page, digest)}
    payload_headers = {"WARC-Payload-Digest": f"sha256:{digest}"}
    if original:
        payload_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id("response", original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    response = build_record(
        "response",
        http_headers if original else http_headers + payload,
        payload_headers,
    )
    return (
        build_record("request", request, link_headers)
        + response
        + build_record("metadata", metadata, link_headers)
    )


def _make_record_id(record_type: str, page: dict, digest: str) -> str:
    record_key = (
        f"{record_type} {page['page_id']} {page['repeat']} {digest} {page['url']}"
    )
    key_hash = hashlib.sha1(record_key.encode(), usedforsecurity=False)
    return f"<urn:uuid:{UUID(bytes=key_hash.digest()[:16], version=5)}>"
