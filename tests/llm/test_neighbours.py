"""Tests for Hilbert curves and approximate nearest neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    make_df,
    read_raw_rows,
    settings,
    collect_tuples,
)
from voltlake.llm import neighbours, queries
from voltlake.llm.hilbert import Curves, hilbert_keys
from voltlake.llm.neighbours import SearchConfig, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors: dict, query_id: int, candidates, k: int) -> list[tuple]:
    scored = sorted(
        (math.dist(vectors[query_id], vectors[n]), n)
        for n in candidates
        if n != query_id
    )
    return [(query_id, rank, n, score) for rank, (score, n) in enumerate(scored[:k], 1)]


def recall(results: list[tuple], vectors: dict, k: int) -> float:
    query_ids = {row[0] for row in results}
    ground_truth = {
        (query, row[2])
        for query in query_ids
        for row in brute_force_top_k(vectors, query, vectors, k)
    }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint16)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("tile_vectors", "tile_queries", "at_once"),
    [(16, 2, 9999), (999, 999, 9999), (999, 999, 120)],
)
def test_returns_top_k_window_candidates_regardless_of_tiling(
    spark, monkeypatch, tile_vectors, tile_queries, at_once
):
    monkeypatch.setattr(neighbours, "NUMBERS_AT_ONCE", at_once)
    points = np.random.default_rng(0).normal(size=(300, 6))
    points[200:] = points[200]
    vectors = dict(enumerate(points.tolist()))
    keys = Curves.fit(points, 3, seed=0).keys(points)
    expected = []
    for query_id in range(0, 300, 10):
        candidates = set()
        for curve in range(3):
            sorted_keys = sorted((keys[n, curve].tobytes(), n) for n in vectors)
            position = sum(
                key < keys[query_id, curve].tobytes() for key, _ in sorted_keys
            )
            candidates |= {
                n for _, n in sorted_keys[max(0, position - 8) : position + 8]
            }
        expected += brute_force_top_k(vectors, query_id, candidates, 5)
    vectors_df = make_df(spark, SCHEMA, *vectors.items())
    config = SearchConfig(
        curves=3, window=8, tile_vectors=tile_vectors, tile_queries=tile_queries
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, config
            ),
            expected,
        )


def test_clustered_vectors_reach_high_recall_with_small_window(spark, caplog):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(100, 32)), 30, axis=0)
    points += rng.normal(0, 0.03, points.shape)
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, SCHEMA, *vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    with caplog.at_level("INFO", "voltlake.llm.neighbours"):
        result_df = nearest_neighbours(
            vectors_df, queries_df, 10, SearchConfig(probe_queries=50)
        )
    window, _ = next(
        r.args for r in caplog.records if r.name == "voltlake.llm.neighbours"
    )
    assert window < 60
    assert recall(collect_tuples(result_df), vectors, 10) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid = {
        0: [1.0, 0.0],
        5: [1.0, 2.0],
        3: [1.0, -2.0],
        4: [1.0, 0.0],
        20: [9.0, 9.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    duplicates = [(5, [1.0, 2.0]), (20, [9.5, 0.0]), (None, [1.0, 0.0])]
    rows = [*valid.items(), *enumerate(invalid, 6), *duplicates]
    vectors_df = with_conflicting_columns(make_df(spark, SCHEMA, *rows))
    expected = [
        row
        for query_id in valid
        for row in brute_force_top_k(valid, query_id, valid, 10)
    ]
    assert_rows_equal(nearest_neighbours(vectors_df, vectors_df), expected)


def test_empty_vectors_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, SCHEMA, (1, [1.0]), (2, [2.0]))
    empty_df = make_df(spark, SCHEMA)
    assert nearest_neighbours(empty_df, vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df, empty_df).isEmpty()


def test_job_has_exact_scores_and_high_recall(spark, folders):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_raw_rows(folders["sample"], "embeddings")
    }
    actual = collect_tuples(queries.hilbert_neighbours(spark, folders["sample"]))
    query_ids = [n for n in vectors if n % 100 == 0]
    assert len(actual) == 10 * len(query_ids)
    assert recall(actual, vectors, 10) >= 0.9
    reranked = (
        brute_force_top_k(vectors, n, [row[2] for row in actual if row[0] == n], 10)
        for n in query_ids
    )
    assert_rows_equal(actual, [row for rows in reranked for row in rows])
