"""Tests for source mixing against a pure-Python implementation of the water-filling algorithm."""

import re
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, split_on_whitespace
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    read_raw_rows,
    settings,
    collect_tuples,
)
from voltlake.llm import queries, recipe
from voltlake.llm.mixing import MixConfig, apply_mix, plan_mix

SOURCES = ["big"] * 300 + ["middle"] * 60 + ["small"] * 10 + ["unwanted"] * 30
CORPUS = [(i, "word " * 10, "en", source, 0) for i, source in enumerate(SOURCES)]


def reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights, capped = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * source_sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2.0 * source_sizes[source]
            for source in uncapped
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_plan_matches_recipe(plan_df, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source, _ in rows:
        source_sizes[source] += len(split_on_whitespace(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], len(split_on_whitespace(text))
        )
    targets = reference_targets(source_sizes)
    actual = collect_tuples(plan_df)
    expected = [
        (
            row[0],
            len(split_on_whitespace(row[1])),
            source_sizes[row[3]],
            targets[row[3]],
        )
        for row in rows
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for _, doc_size, _, _, sampled_words, copies, source in actual:
        assert copies in (0, 1, 2) and sampled_words == copies * doc_size
        sampled_sizes[source] += sampled_words
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    config = MixConfig(
        {"big": 1, "middle": 1, "small": 8, "absent": 5}, budget_share=0.7, max_epochs=2
    )
    plan_df = (
        plan_mix(documents(spark, CORPUS), config)
        .groupBy("source", "target")
        .sum("taken")
    )
    targets = {"small": 200, "middle": 1200, "big": 1400, "unwanted": 0}
    assert_rows_equal(
        plan_df,
        [
            (source, float(num_words), num_words)
            for source, num_words in targets.items()
        ],
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan_df = plan_mix(
        documents(spark, CORPUS), MixConfig(dict.fromkeys(SOURCES, 1), 10, max_epochs=3)
    )
    assert {row.copies for row in plan_df.collect()} == {3}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, CORPUS)
    weights = dict.fromkeys(SOURCES, 1)
    baseline = sorted(collect_tuples(plan_mix(docs, MixConfig(weights))))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        assert (
            sorted(collect_tuples(plan_mix(docs.repartition(3), MixConfig(weights))))
            == baseline
        )
    assert (
        sorted(collect_tuples(plan_mix(docs, MixConfig(weights, seed=1)))) != baseline
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:3], []],
    ids=["odd", "blank", "empty"],
)
def test_apply_mix_replicates_full_rows_according_to_plan(spark, rows):
    docs = documents(spark, rows)
    config = recipe.build_mix_config(docs)
    plan_df = plan_mix(docs, config)
    mixed_df = apply_mix(docs, config)
    assert_plan_matches_recipe(plan_df, rows)
    assert mixed_df.columns == docs.columns
    expected = [
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


def test_query_matches_recipe_without_python_udfs(spark, folders):
    plan_df = queries.source_mix(spark, folders["sample"])
    rows = [
        tuple(row.values()) for row in read_raw_rows(folders["sample"], "documents")
    ]
    assert_plan_matches_recipe(plan_df, rows)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(plan_df))
