"""Tests for exact deduplication, comparing the extendible hash index with grouping by text."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    run_sql,
    settings,
    collect_tuples,
)
from voltlake.llm import queries, sql
from voltlake.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from voltlake.llm.hash_directory import Directory

SCHEMA = "doc_id bigint, text string"


def reference_dedup_results(rows, existing_rows=()):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in [*existing_rows, *rows]:
        ids_by_text[text or ""].append(doc_id)
    results = []
    for doc_id, text, *_ in rows:
        ids = ids_by_text[text or ""]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        results.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    return results


def test_splits_only_overflowing_buckets_and_doubles_directory():
    initial_directory = Directory.of_buckets(np.array([1]), np.array([0]))
    directory = initial_directory.split(np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=8)
    assert directory.depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets().tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
    bucket_ids = np.unique(directory.buckets())
    assert (
        Directory.of_buckets(bucket_ids, bucket_ids).depths.tolist()
        == directory.depths.tolist()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_find_exact_duplicates_matches_reference(spark, rows):
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows)), reference_dedup_results(rows)
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    rows = [(i, prose(i % 40, 3) if i % 3 else "hot") for i in range(300)]
    index = HashIndex(
        spark, str(tmp_path), 256, lambda text: F.xxhash64(F.length(text))
    )
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, small_batch_conf):
        assert_rows_equal(
            index.insert(make_df(spark, SCHEMA, *rows)), reference_dedup_results(rows)
        )
    assert (
        spark.read.parquet(f"{tmp_path}/buckets/1").agg(F.max("chain")).first()[0] > 1
    )


def test_incremental_insert_matches_existing_texts_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    batch1 = [(i, prose(i, 8)) for i in range(200)]
    batch2 = [(500, batch1[3][1]), (-1, batch1[4][1]), (501, "new")]
    batch3 = [(1000 + i, prose(i + 150, 8)) for i in range(600)]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=1024)
    index.add(make_df(spark, SCHEMA, *batch1))
    initial_depth = index.directory().depth
    (
        tmp_path / "buckets" / "2"
    ).mkdir()  # Simulate leftover output from an interrupted insert.

    assert_rows_equal(
        index.insert(make_df(spark, SCHEMA, *batch2)),
        reference_dedup_results(batch2, batch1),
    )
    directory = index.directory()
    assert 1 <= len(set(directory.buckets()[directory.generations == 3])) <= len(batch2)
    assert index.kept_rows().count() == 201

    assert_rows_equal(
        index.insert(make_df(spark, SCHEMA, *batch3)),
        reference_dedup_results(batch3, batch1 + batch2),
    )
    assert index.directory().depth > initial_depth >= 4


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[3]])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        row for i, row in enumerate(EDGE_CASE_DOCUMENTS) if i not in (0, 6, 7, 11)
    ]
    assert_rows_equal([row[:5] for row in collect_tuples(deduped_df)], expected)


def test_query_matches_reference_sql(spark, folders):
    actual = queries.exact_duplicate_groups(spark, folders["sample"]).toArrow()
    assert_tables_equal(actual, run_sql(folders["sample"], sql.EXACT_DUPLICATE_GROUPS))
