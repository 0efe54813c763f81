"""Tests for writing, reading and assembling WARC records. All pages and archives are synthetic."""

import gzip
import hashlib
import zlib

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    run_sql,
    settings,
    collect_tuples,
)
from voltlake.llm import queries, sql, warc_writer
from voltlake.llm.warc_reader import (
    assemble_captures,
    get_metadata_field,
    read_records,
    resolve_revisits,
)
from voltlake.llm.warc_writer import PAGE_ID_FIELD, write_archives
from voltlake.storage import named_files

SCHEMA = "page_id bigint, url string, html string"
SHARED_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 4
PAGES = [
    (5, "http://a.example/x?y=1#z", SHARED_HTML),
    (3, "http://b.example/ü x\r\nWARC-Type: forged", SHARED_HTML),
    (3, "http://c.example/", SHARED_HTML),
    (None, None, SHARED_HTML),
    (6, "", None),
    (7, "no address", ""),
    (8, "http://d.example", "é" * 49 + "x"),
    (9, "http://d.example", "é" * 49 + "x"),
    (10, "http://d.example", "é" * 50),
    (11, "http://d.example", "é" * 50),
    (12, "http://e.example", "long " * 4_000_000),
    (5, "http://a.example/x?y=1#z", SHARED_HTML),
]


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: str = ""
) -> str:
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    return (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "odd name 100%"
    pages_df = with_conflicting_columns(make_df(spark, SCHEMA, *PAGES))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_archives(pages_df.coalesce(1), str(folder), captures_per_archive=2)
    return folder


def test_each_record_is_separate_gzip_member(archives):
    members = []
    for path in archives.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(PAGES)
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type:") == 1
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_round_trip_preserves_pages(spark, archives):
    captures_df = assemble_captures(read_records(spark, str(archives)))
    page_id_col = get_metadata_field(PAGE_ID_FIELD).cast("bigint")
    original_ids = {0: 3, 2: 3, 3: 3, 9: 10, 11: 3}
    expected_stored, expected_resolved = [], []
    for index, (page_id, _, html) in enumerate(PAGES):
        payload = (html or "").encode()
        record_type = "revisit" if index in original_ids else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected_stored.append(
            (page_id, b"" if index in original_ids else payload, ["request"])
        )
        expected_resolved.append(
            (page_id, len(payload), digest, record_type, original_ids.get(index))
        )
    assert_rows_equal(
        captures_df.select(page_id_col, "response.payload", "requests.record_type"),
        expected_stored,
    )
    assert_rows_equal(
        resolve_revisits(captures_df, page_id_col).drop("target_uri", "capture_id"),
        expected_resolved,
    )


def test_duplicate_rows_become_captures_with_unique_record_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc_writer, "REPEATS_AT_ONCE", 4)
    pages = (
        [(1, "a", SHARED_HTML)] * 30
        + [(1, "a", "short")] * 2
        + [(None, None, None)] * 3
    )
    write_archives(make_df(spark, SCHEMA, *pages), f"{tmp_path}/crawl")
    records_df = read_records(spark, f"{tmp_path}/crawl")
    assert records_df.select("record_id").distinct().count() == 3 * len(pages)
    assert len(list(tmp_path.glob("crawl/*.warc.gz"))) > 3
    responses_df = records_df.filter("record_type IN ('response', 'revisit')")
    assert_rows_equal(
        responses_df.groupBy("record_type").count(), [("response", 6), ("revisit", 29)]
    )


def test_spark_fallback_reader_matches_arrow_reader(spark, archives, monkeypatch):
    streamed_rows = collect_tuples(
        read_records(spark, str(archives), keep_payloads=False)
    )
    monkeypatch.setattr(named_files, "ARROW_SCHEMES", {})
    assert_rows_equal(
        read_records(spark, str(archives), keep_payloads=False), streamed_rows
    )


def test_concurrent_records_join_across_files_in_either_direction(spark, tmp_path):
    first_file_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m1", "r1", "q1"),
        record("response", "r2"),
        record("request", "lost", "absent"),
    ]
    second_file_records = [
        record("metadata", "m2", "r1", "r2"),
        record("response", "r1", "q1", block="body"),
        record("revisit", "alone"),
    ]
    (tmp_path / "a.warc").write_bytes("".join(first_file_records).encode())
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress("".join(second_file_records).encode())
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    assert_rows_equal(
        captures_df[
            "capture_id", "response.payload", "requests.record_id", "metadata.record_id"
        ],
        [
            ("<r1>", b"body", ["<q1>"], ["<m1>", "<m2>"]),
            ("<r2>", b"", [], ["<m2>"]),
            ("<alone>", b"", [], []),
            ("<lost>", None, ["<lost>"], []),
        ],
    )


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_records = [record("metadata", f"m{n}", "r") for n in range(100)]
    (tmp_path / "a.warc").write_bytes(
        "".join([record("response", "r"), *metadata_records]).encode()
    )
    rows = assemble_captures(
        read_records(spark, str(tmp_path)), max_companions=20
    ).collect()
    assert sorted(row.part for row in rows if row.response.record_id == "<r>") == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert len({metadata.record_id for row in rows for metadata in row.metadata}) == 100


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("response", "r", block="x" * 50)[:-30].encode()
    )
    with pytest.raises(Exception, match="cut.warc.*cut short"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).isEmpty()


def test_job_matches_sql_reference(spark, folders):
    actual = queries.warc_round_trip(spark, folders["sample"]).toArrow()
    assert_tables_equal(actual, run_sql(folders["sample"], sql.ARCHIVED_PAYLOADS))
