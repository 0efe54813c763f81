"""Apply changes to keyed tables and compute diffs between table versions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.joins import join_group_aggregates, union_all
from voltlake.runtime import broadcast_if_small

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
# Absolute and relative tolerance for doubles, since floating-point sums depend on summation order.
ROUNDING_TOLERANCE = 1e-9


class SchemaDiff(NamedTuple):
    """Names of the columns that differ between the incoming and stored schemas."""

    added: list[str]
    removed: list[str]
    retyped: list[str]


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorting lowest.

    Using an aggregate lets each task pre-aggregate hot keys before the shuffle. Ties are broken
    by the remaining columns, so the result does not depend on input order.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*order_by, *value_columns)).alias("_winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*").select(*df.columns)
    )


def upsert(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, keeping only the latest row for each changed key.

    Rows for other keys pass through unchanged and, for a small batch, are not shuffled.
    Stored rows with a null key column, which may be numerous, bypass the joins entirely.
    """
    has_key = reduce(and_, map(F.isnotnull, keys))
    keyed_df = stored.filter(has_key)
    changed_keys = broadcast_if_small(changes.select(*keys).distinct()).filter(has_key)
    candidates_df = keyed_df.join(changed_keys, list(keys), "semi").unionByName(changes)
    unchanged_df = keyed_df.join(changed_keys, list(keys), "anti")
    return union_all(
        [stored.filter(~has_key), unchanged_df, newest(candidates_df, keys, order_by)]
    )


def add_up(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge both inputs into one row per key by summing every non-key column."""
    sums = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(changes).groupBy(*keys).agg(*sums)


def compare_schemas(stored: DataFrame, incoming: DataFrame) -> SchemaDiff:
    """Compare two schemas by column name (case-insensitive) and data type."""
    old_types, new_types = (
        {name.lower(): dtype for name, dtype in df.dtypes} for df in (stored, incoming)
    )
    return SchemaDiff(
        added=[name for name in incoming.columns if name.lower() not in old_types],
        removed=[name for name in stored.columns if name.lower() not in new_types],
        retyped=[
            name
            for name, dtype in stored.dtypes
            if new_types.get(name.lower(), dtype) != dtype
        ],
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] | None
) -> DataFrame:
    """Return a row-level diff: ``change`` type, ``before`` and ``after`` rows and ``copies`` count.

    Rows are matched on ``keys``, which must be unique on each side, and count as changed if any
    non-key column differs, allowing for rounding error in doubles. Without keys, identical rows
    are matched one-to-one. Comparisons are null-safe. Both sides go through a single aggregation,
    so duplicate rows are pre-aggregated before the shuffle.
    """
    keys = keys or old_df.columns
    value_columns = [name for name in old_df.columns if name not in keys]
    combined_df = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    value_aggs = [
        F.max(F.when(F.col("_sign") == sign, F.col(name))).alias(f"_{side}_{name}")
        for side, sign in (("old", -1), ("new", 1))
        for name in value_columns
    ]
    matched_df = combined_df.groupBy(*keys).agg(
        F.sum("_sign").alias("_gained"), *value_aggs
    )

    def is_unchanged(name: str) -> Column:
        before = F.col(f"_old_{name}")
        after = F.col(f"_new_{name}")
        if dict(old_df.dtypes)[name] != "double":
            return before.eqNullSafe(after)
        scaled_diff = F.abs(before - after) / F.greatest(
            F.abs(before), F.abs(after), F.lit(1.0)
        )
        return before.eqNullSafe(after) | F.coalesce(
            scaled_diff <= ROUNDING_TOLERANCE, F.lit(False)
        )

    def build_row_struct(side: str) -> Column:
        return F.struct(
            *(
                F.col(c if c in keys else f"_{side}_{c}").alias(c)
                for c in old_df.columns
            )
        )

    count_delta = F.col("_gained")
    return matched_df.filter(
        ~reduce(and_, map(is_unchanged, value_columns), count_delta == 0)
    ).select(
        F.when(count_delta > 0, ADDED)
        .when(count_delta < 0, REMOVED)
        .otherwise(CHANGED)
        .alias("change"),
        F.when(count_delta <= 0, build_row_struct("old")).alias("before"),
        F.when(count_delta >= 0, build_row_struct("new")).alias("after"),
        F.greatest(F.abs(count_delta), F.lit(1)).alias("copies"),
    )


def compare_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key whose rows differ in content or count; null keys form one group.

    ``change`` is 'added', 'removed' or 'changed'. For changed keys, ``changed_columns`` lists the
    columns whose sets of distinct values differ.
    """
    columns = [name for name in old_df.columns if name != key]
    combined_df = old_df.withColumns(
        {"old_rows": F.lit(1), "new_rows": F.lit(0)}
    ).unionByName(new_df.withColumns({"old_rows": F.lit(0), "new_rows": F.lit(1)}))
    mismatched_df = (
        combined_df.groupBy(key, *columns)
        .agg(*_sum_row_counts())
        .filter("old_rows <> new_rows")
    )
    differing_keys = broadcast_if_small(mismatched_df.select(key).distinct())
    return _explain_differences(
        join_group_aggregates(combined_df, differing_keys, [key]), key, columns
    )


def _sum_row_counts() -> list[Column]:
    return [F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows")]


def _explain_differences(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    # A key may have too many distinct values to collect, so emit one row per (key, column, value).
    # `_column` is the 1-based column index, or 0 for the row holding the key's total counts.
    value_counts = (
        df.groupingSets([[key], *([key, name] for name in columns)], key, *columns)
        .agg(*_sum_row_counts(), F.array(*map(F.grouping, columns)).alias("_left_out"))
        .withColumn("_column", F.array_position("_left_out", 0))
    )
    missing_in_old = F.col("old_rows") == 0
    missing_in_new = F.col("new_rows") == 0
    changed_names = [
        F.when(
            F.bool_or((F.col("_column") == index) & (missing_in_old | missing_in_new)),
            name,
        )
        for index, name in enumerate(columns, start=1)
    ]
    key_summary = value_counts.groupBy(key).agg(
        F.min_by("old_rows", "_column").alias("old_rows"),
        F.min_by("new_rows", "_column").alias("new_rows"),
        F.concat_ws(",", *changed_names).alias("_names"),
    )
    change_type = (
        F.when(missing_in_old, ADDED).when(missing_in_new, REMOVED).otherwise(CHANGED)
    )
    changed_columns = F.when(change_type == CHANGED, F.col("_names")).alias(
        "changed_columns"
    )
    return key_summary.select(
        key, change_type.alias("change"), "old_rows", "new_rows", changed_columns
    )
