"""Tests for SimHash fingerprints, edges and connected components against all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_components,
    reference_simhash,
    prose,
    texts,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    read_raw_rows,
    settings,
    collect_tuples,
)
from voltlake.llm import queries, simhash
from voltlake.llm.components import EDGE_SCHEMA, connected_components

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def all_pairs_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    def is_near_duplicate(left, right):
        return (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance

    return reference_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)),
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, monkeypatch, width):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    input_texts = [
        None,
        "",
        " \n",
        "A",
        "a\x0bB",
        " É b c\x1cd  E\r\n",
        "a b " * 9,
        prose(0, 200),
    ]
    result_df = texts(spark, *input_texts).select(
        "doc_id", simhash.fingerprint(F.col("text"), width)
    )
    assert [value % 2**64 for _, value in sorted(collect_tuples(result_df))] == [
        reference_simhash(text, width) for text in input_texts
    ]


@pytest.mark.parametrize(("distance", "max_bucket"), [(0, 512), (3, 40), (5, 512)])
def test_bucket_splitting_preserves_components(spark, distance, max_bucket):
    rng = random.Random(distance)
    fingerprints = []
    for num_varying_bits, count in [(14, 250), (64, 100), (64, 50)]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), num_varying_bits)
        flips = (rng.sample(bits, rng.randint(0, 7)) for _ in range(count))
        fingerprints += [centre ^ sum(1 << bit for bit in flipped) for flipped in flips]
    signed = dict(
        enumerate(value - 2**63 for value in fingerprints + fingerprints[:1] * 200)
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        fingerprints_df = make_df(
            spark, "doc_id bigint, fingerprint bigint", *signed.items()
        )
        actual = collect_tuples(
            simhash.group_fingerprints(fingerprints_df, distance, max_bucket)
        )
    expected = all_pairs_components(signed, distance)
    sizes = Counter(expected.values())
    assert_rows_equal(
        actual, [(n, signed[n], root, sizes[root]) for n, root in expected.items()]
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-150, 150), 300)
    edges = [*pairwise(chain), *((9999, leaf) for leaf in range(1000, 1200))]
    with settings(spark, SMALL_PARTITIONS_CONF):
        edges_df = make_df(
            spark, EDGE_SCHEMA, *((max(edge), min(edge)) for edge in edges)
        )
        actual = collect_tuples(connected_components(edges_df, links_at_once=20))
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_near_duplicates_handles_edge_case_documents(spark):
    result_df = simhash.near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS)).drop(
        "fingerprint"
    )
    blank_docs = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    singletons = [
        (doc_id, doc_id, 1) for doc_id in (4, 5, 6, 7, None, -(2**63), 2**63 - 1)
    ]
    assert_rows_equal(
        result_df, [*blank_docs, *singletons, (7, 7, 3), (7, 7, 3), (8, 7, 3)]
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (9, EDGE_CASE_DOCUMENTS[5][1].upper() + " more", "", "", 0),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 4, 5, 6, 8, 10, 12, 13)]
    assert_rows_equal([row[:5] for row in collect_tuples(deduplicated_df)], expected)


def test_deduplication_shuffles_each_join_side_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            simhash.drop_near_duplicates(texts(spark, "a b", "A B", "c"))
        )
    assert "SortMergeJoin [doc_id" in plan
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?doc_id", plan)) == 2


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_all_pairs_reference(spark, folders):
    rows = read_raw_rows(folders["tiny"], "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    roots = all_pairs_components(fingerprints, 3)
    assert len(set(roots.values())) < len(rows)
    result_df = queries.simhash_components(spark, folders["tiny"]).drop(
        "component_size"
    )
    assert_rows_equal(
        result_df, [(n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints]
    )
