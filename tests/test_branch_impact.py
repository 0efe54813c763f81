"""Tests for branch impact reports against gold tables built in DuckDB and diffed in Python."""

import math
from collections import Counter

from tests.support import (
    assert_rows_equal,
    make_df,
    read_raw_rows,
    run_sql,
    collect_tuples,
)
from voltlake.lake import GOLD, SILVER
from voltlake.models.gold import GOLD_KEYS, GOLD_MODELS
from voltlake.operators.changes import diff_rows
from voltlake.plans.impact import IMPACT_LAYER
from voltlake.plans.queries import branch_impact_report
from voltlake.plans.sql import build_branch_gold_sql


def is_same(old, new) -> bool:
    are_doubles = isinstance(old, float) and isinstance(new, float)
    return (
        math.isclose(old, new, rel_tol=1e-9, abs_tol=1e-9)
        if are_doubles
        else old == new
    )


def reference_impact(old: list[tuple], new: list[tuple], num_key_columns: int) -> tuple:
    if not num_key_columns:
        before, after = Counter(old), Counter(new)
        return len(old), len(new), (after - before).total(), (before - after).total(), 0
    before, after = (
        {row[:num_key_columns]: row[num_key_columns:] for row in rows}
        for rows in (old, new)
    )
    matched_keys = before.keys() & after.keys()
    num_changed = sum(
        not all(map(is_same, before[key], after[key])) for key in matched_keys
    )
    return (
        len(old),
        len(new),
        len(new) - len(matched_keys),
        len(old) - len(matched_keys),
        num_changed,
    )


def test_report_matches_reference_and_persists_row_diffs(spark, folders, lake):
    folder, expected = folders["awkward"], []
    branches = {load["branch"] for load in read_raw_rows(folder, "load_log")} - {"main"}
    for table in GOLD_MODELS:
        old = collect_tuples(run_sql(folder, build_branch_gold_sql(table, "main")))
        for branch in branches:
            new = collect_tuples(run_sql(folder, build_branch_gold_sql(table, branch)))
            expected.append(
                (
                    branch,
                    table,
                    *reference_impact(old, new, len(GOLD_KEYS.get(table, ()))),
                )
            )
    assert_rows_equal(branch_impact_report(spark, folder, lake.root), expected)

    stored_diff_df = lake.version("dev").layer(IMPACT_LAYER)["customer_lifetime_value"]
    (expected_row,) = (
        row for row in expected if row[:2] == ("dev", "customer_lifetime_value")
    )
    assert stored_diff_df.count() == sum(expected_row[-3:]) > 0
    assert not lake.layer(SILVER) and not lake.layer(GOLD)


def test_report_is_empty_without_branches(spark, folders):
    assert branch_impact_report(spark, folders["empty"]).isEmpty()


def test_diff_ignores_rounding_error_and_counts_duplicates(spark):
    old = make_df(spark, "k int, x double", (None, 1e12), (1, None), (2, 0.0))
    new = make_df(spark, "k int, x double", (None, 1e12 + 1), (1, 0.0), (3, 0.0))
    assert_rows_equal(
        diff_rows(old, new, ["k"]).select("change", "before.k", "after.k"),
        [("changed", 1, 1), ("removed", 2, None), ("added", None, 3)],
    )
    duplicates_diff_df = diff_rows(old, old.union(old).union(old), None)
    assert_rows_equal(duplicates_diff_df.select("change", "copies"), [("added", 2)] * 3)
