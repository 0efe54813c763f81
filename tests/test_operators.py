"""Tests for the generic DataFrame operators on small inputs and hot keys."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.operators import changes, stats
from voltlake.operators.joins import salted_join
from voltlake.operators.quantiles import compute_exact_quantiles
from voltlake.operators.ranking import average_rank, get_top_rows
from voltlake.operators.timeseries import build_time_rollup, build_time_series

QUANTILES = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}


@pytest.mark.parametrize("max_sorted_rows", [5, 1_000_000])
def test_quantiles_are_exact_regardless_of_sort_limit(spark, max_sorted_rows):
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.normal(size=1_001),
        "far outlier": np.append(rng.random(500) * 1e-3, 1e6),
        "one hot value": np.append(np.full(300, 7.0), rng.integers(0, 15, 200)),
        "constant": np.full(50, 0.1),
        None: np.array([3.0]),
    }
    rows = [(group, value) for group, sample in groups.items() for value in sample]
    df = make_df(
        spark, "g string, x double", *rows, ("smooth", None), ("no number", math.nan)
    )
    expected = [
        (group, "x", *np.quantile(sample, list(QUANTILES.values())).tolist())
        for group, sample in groups.items()
    ]
    assert_rows_equal(
        compute_exact_quantiles(df, ["x"], QUANTILES, ["g"], max_sorted_rows), expected
    )


def test_ungrouped_quantiles_handle_infinite_values(spark):
    df = make_df(
        spark, "x double", (-math.inf,), (1.0,), (2.0,), (4.0,), (8.0,), (math.inf,)
    )
    assert collect_tuples(
        compute_exact_quantiles(df, ["x"], {"median": 0.5}, max_sorted_rows=2)
    ) == [("x", 3.0)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_df(
        spark, "k int, a int", *((k, a) for k in (1, 2, 3, 5, None) for a in (0, 0, 1))
    )
    right_df = make_df(
        spark,
        "k int, b int",
        *((k, b) for k in (1, 4, 5, None) for b in (0, 1)),
        (2, 9),
    )
    hot_keys = {1: 3, 2: 4, 3: 2, None: 5}, {1: 40, 5: 2, None: 3}
    assert_rows_equal(
        salted_join(left_df, right_df, "k", how, *hot_keys),
        collect_tuples(left_df.join(right_df, "k", how)),
    )


def test_upsert_keeps_newer_target_row(spark):
    schema = "id int, version int, name string"
    unmatched_rows = [(3, 1, "x")] * 2
    target_df = make_df(
        spark, schema, (1, 5, "kept"), (2, None, "a"), (2, None, "b"), *unmatched_rows
    )
    source_df = make_df(spark, schema, (1, 4, "late"), (2, 1, None), (4, None, "new"))
    expected = [(1, 5, "kept"), (2, 1, None), *unmatched_rows, (4, None, "new")]
    merged_df = changes.upsert(target_df, source_df, ["id"], ["version"])
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(
        changes.upsert(merged_df, source_df, ["id"], ["version"]), expected
    )


def test_compare_schemas_is_case_insensitive(spark):
    old_df = make_df(spark, "id int, gone int, Cost int")
    new_df = make_df(spark, "ID int, cost string, x int")
    assert changes.compare_schemas(old_df, new_df) == (["x"], ["gone"], ["Cost"])


def test_constant_column_has_one_bin_and_null_correlation(spark):
    df = spark.range(0, 5, numPartitions=8).withColumn("flat", F.lit(0.1))
    assert_rows_equal(
        stats.compute_histograms(df, ["id", "flat"], bins=2),
        [("id", 1, 0.0, 2.0, 2), ("id", 2, 2.0, 4.0, 3), ("flat", 1, 0.1, 0.1, 5)],
    )
    assert_rows_equal(
        stats.compute_correlations(df, ["id", "flat"]),
        [
            ("id", "id", 1.0),
            ("id", "flat", None),
            ("flat", "id", None),
            ("flat", "flat", None),
        ],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = make_df(spark, "g string, x int", *((None, x) for x in (-2, 2, 3, 4, 7)))
    assert_rows_equal(
        stats.compute_boxplot_stats(df, "g", ["x"]),
        [(None, "x", 2.0, 3.0, 4.0, 2.0, 7.0, 1)],
    )


def test_crosstab_fills_with_zero_and_drops_null_groups(spark):
    df = make_df(spark, "g string, x string", ("a", "yes"), ("a", "yes"), (None, "no"))
    assert_rows_equal(stats.crosstab(df, ["g"], "x", ["yes", "no"]), [("a", 2, 0)])


def test_average_rank_assigns_mean_rank_to_ties(spark):
    df = make_df(spark, "x int", (10,), (10,), (20,))
    assert_rows_equal(
        df.select("x", average_rank(F.col("x"))), [(10, 1.5), (10, 1.5), (20, 3.0)]
    )


def test_get_top_rows_sorts_nulls_last(spark):
    df = make_df(spark, "id int, x int", (1, None), (None, 5), (2, 5), (3, 9))
    assert collect_tuples(get_top_rows(df, 3, "x", ["id"])) == [
        (1, 3, 9),
        (2, 2, 5),
        (3, None, 5),
    ]


def test_time_rollup_handles_week_spanning_two_months(spark):
    timestamps = [datetime(2024, 1, 31, 5), datetime(2024, 2, 1, 5)]
    df = make_df(spark, "at timestamp_ntz", *((ts,) for ts in timestamps), (None,))
    assert_rows_equal(
        build_time_rollup(df, "at", ["P1W", "P1M"], n=F.count("*")),
        [
            ("P1W", datetime(2024, 1, 29), 2),
            ("P1M", datetime(2024, 1, 1), 1),
            ("P1M", datetime(2024, 2, 1), 1),
        ],
    )
    assert_rows_equal(
        build_time_series(df, "at", None, n=F.count("*")),
        [(ts, 1) for ts in timestamps],
    )
