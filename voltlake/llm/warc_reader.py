"""Read WARC archives and assemble their records into one nested row per capture.

A crawler stores a capture as separate request, response and metadata records, which reference each
other through ``WARC-Concurrent-To`` and may be in different archives. Records are joined on those
ids, without relying on their order in a file.
"""

import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltlake.llm.frames import skew_join_groups
from voltlake.llm.warc_format import BLANK_LINE, parse_records
from voltlake.runtime import materialize
from voltlake.storage.named_files import make_file_opener, is_accessible_from_executors

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "declared_digest string, concurrent_to array<string>, head string, payload_bytes bigint, "
    "payload_digest string, payload binary"
)
SINGLE_VALUE_HEADERS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
    "warc-payload-digest",
)
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
BATCH_BYTES = 8 * 1024**2
BATCH_ROWS = 4096

_open_file = make_file_opener()


def read_records(
    spark: SparkSession, input_dir: str, keep_payloads: bool = True
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a directory into one row per record.

    ``head`` holds the HTTP start line and headers, or the fields of a metadata record, and
    ``payload`` holds the remaining raw bytes. The payload size and SHA-256 are computed from the
    bytes read, even if ``keep_payloads`` is false. A corrupt archive fails the job with an error
    that includes its path.

    Tasks stream their archives. If Arrow does not support the file system, Spark loads each file
    into memory instead.
    """
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    content = (
        F.lit(None).cast("binary")
        if is_accessible_from_executors(spark, input_dir)
        else F.col("content")
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_batches = partial(_read_archives, to_arrow_schema(schema), keep_payloads)
    return files_df.select("path", content.alias("content")).mapInArrow(
        read_batches, schema
    )


def assemble_captures(records_df: DataFrame, max_companions: int = 1000) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``response`` is the primary record: a response, revisit or resource. The two arrays hold its
    companions, the records linked to it by ``WARC-Concurrent-To`` in either direction, sorted by
    id. A companion linked to several captures appears in each, and an unmatched companion becomes
    a capture with a null response. Duplicate records are removed, and records with a null id or
    any other type are dropped. Empty input produces an empty result.

    To bound row size, a capture with more than ``max_companions`` companions is split across
    several rows, numbered by ``part``. For all other captures, ``part`` is 0.
    """
    records_df = materialize(records_df.where(F.col("record_id").isNotNull()))
    is_primary = F.col("record_type").isin(*PRIMARY_RECORD_TYPES)
    record_id = F.col("record_id")
    record = F.struct(*(name for name in records_df.columns if name != "concurrent_to"))
    primary_df = records_df.where(is_primary).select(
        record_id.alias("capture_id"), record.alias("response")
    )
    companions_df = records_df.where(F.col("record_type").isin("request", "metadata"))

    inbound_df = companions_df.select(
        F.explode("concurrent_to").alias("capture_id"), "record_id"
    )
    outbound_df = records_df.where(is_primary).select(
        record_id.alias("capture_id"), F.explode("concurrent_to").alias("record_id")
    )
    links_df = inbound_df.join(
        primary_df.select("capture_id"), "capture_id", "semi"
    ).unionByName(outbound_df)
    members_df = materialize(
        companions_df.select("record_id", record.alias("record"))
        .join(links_df.repartition("record_id").distinct(), "record_id", "left")
        .select(F.coalesce("capture_id", "record_id").alias("capture_id"), "record")
    )
    counts_df = members_df.groupBy("capture_id").agg(F.count("*").alias("companions"))
    oversized_df = materialize(counts_df.where(F.col("companions") > max_companions))
    num_parts = F.coalesce(F.ceil(F.col("companions") / max_companions), F.lit(1))

    def collect_records(record_type: str) -> Column:
        matching_record = F.when(
            F.col("record.record_type") == record_type, F.col("record")
        )
        return F.sort_array(F.collect_set(matching_record))

    aggregated_df = (
        skew_join_groups(members_df, oversized_df, "capture_id", "companions", "left")
        .groupBy(
            "capture_id",
            F.pmod(F.xxhash64("record.record_id"), num_parts).alias("part"),
        )
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    deduplicated_df = primary_df.groupBy("capture_id").agg(
        F.min("response").alias("response")
    )
    return deduplicated_df.join(aggregated_df, "capture_id", "full").select(
        "capture_id",
        F.coalesce("part", F.lit(0)).alias("part"),
        "response",
        *(F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata")),
    )


def get_metadata_field(name: str) -> Column:
    """Return the first value of a field in a capture's ``metadata`` records, or null."""
    fields = F.array_join("metadata.head", "\n")
    return F.nullif(
        F.regexp_extract(fields, rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1), F.lit("")
    )


def resolve_revisits(captures_df: DataFrame, label: Column) -> DataFrame:
    """Return the ``label`` and full payload size and digest of each capture that has a response.

    A revisit stores no payload, so its ``payload_bytes`` and ``payload_digest`` come from the
    response it references, and ``refers_to`` holds that response's label. All three are null if the
    response is missing. The other columns are ``record_type``, ``target_uri`` and ``capture_id``.
    """
    response_fields = [
        "record_type",
        "target_uri",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ]
    flattened_df = materialize(
        captures_df.where(F.col("response").isNotNull())
        .groupBy(
            "capture_id",
            *(F.col("response")[name].alias(name) for name in response_fields),
        )
        .agg(F.min(label).alias("label"))
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits_df = flattened_df.where(is_revisit).drop("payload_bytes", "payload_digest")
    non_revisits_df = flattened_df.where(~is_revisit)
    originals_df = non_revisits_df.select(
        F.col("capture_id").alias("refers_to"),
        F.col("label").alias("original"),
        "payload_bytes",
        "payload_digest",
    ).join(revisits_df.groupBy("refers_to").count(), "refers_to")
    resolved_df = skew_join_groups(
        revisits_df, materialize(originals_df), "refers_to", "count", "left"
    )
    return resolved_df.unionByName(non_revisits_df, allowMissingColumns=True).select(
        "label",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
        "target_uri",
        "capture_id",
    )


def _read_archives(
    schema: pa.Schema, keep_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _read_file_records(path, content, keep_payloads):
                rows.append(row)
                buffered_bytes += len(row[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.record_batch(list(zip(*rows)), schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)


def _read_file_records(
    path: str, content: pa.Scalar, keep_payloads: bool
) -> Iterator[tuple]:
    try:
        with _open_archive(path, content) as stream:
            for headers, block in parse_records(io.BufferedReader(stream, 1024**2)):
                yield _record_to_row(headers, block, keep_payloads)
    except (OSError, ValueError) as error:
        raise ValueError(f"Cannot read the archive {path}: {error}") from error


def _open_archive(path: str, content: pa.Scalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.input_stream(
            content.as_buffer(), "gzip" if path.endswith(".gz") else None
        )
    return _open_file(path)


def _record_to_row(
    headers: dict[str, list[str]], block: bytes, keep_payloads: bool
) -> tuple:
    content_type = headers.get("content-type", [""])[0].lower()
    head, payload = b"", block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    return (
        *(headers.get(name, [None])[0] for name in SINGLE_VALUE_HEADERS),
        headers.get("warc-concurrent-to", []),
        head.decode(errors="replace"),
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        payload if keep_payloads else None,
    )
