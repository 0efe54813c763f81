"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one task. This
module instead represents a group as value ranges, tracking the row counts below and within each.
A range too large for one task is split into equal-width buckets by a map-side aggregation, and only
buckets containing a target rank are kept. This usually takes one or two passes, which shuffle only
bucket summaries. Only the values in the remaining ranges are then sorted.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.literals import named_column
from voltlake.operators.joins import join_group_aggregates
from voltlake.runtime import broadcast_if_small

MAX_SORTED_ROWS = 50_000
NUM_BUCKETS = 8192


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``keys``, ``column_name`` and ``value``; drop nulls and NaNs."""
    double_cols = [named_column(name).cast("double").alias(name) for name in columns]
    return df.unpivot(list(keys), double_cols, "column_name", "value").dropna(
        subset="value"
    )


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute exact quantiles for each group and ``column_name`` that has values.

    The result has one column per entry in ``probabilities``. Quantile q is linearly interpolated at
    position q * (n - 1) of the sorted values.
    """
    values_df = unpivot_numeric_columns(df, columns, group_by)
    keys = [*group_by, "column_name"]
    ranges_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("_total"),
        F.lit(0).cast("bigint").alias("_below"),
        F.count("*").alias("_within"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )
    is_oversized = (F.col("_within") > max_sorted_rows) & (
        F.col("_low") < F.col("_high")
    )
    while True:
        ranges_df = broadcast_if_small(ranges_df)
        is_last_pass = ranges_df.filter(is_oversized).isEmpty()
        ranges_df = _refine_ranges(
            values_df, ranges_df, keys, probabilities.values(), is_oversized
        )
        if is_last_pass:
            quantiles = [
                _interpolate(q).alias(name) for name, q in probabilities.items()
            ]
            return ranges_df.groupBy(*keys, "_total").agg(*quantiles).drop("_total")


def _get_quantile_position(probability: float) -> Column:
    return (F.col("_total") - 1) * float(probability)


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("_below")) & (rank < F.col("_below") + F.col("_within"))


def _refine_ranges(
    values_df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    probabilities: Iterable[float],
    is_oversized: Column,
) -> DataFrame:
    """Split ranges into buckets and keep those containing a target rank.

    Oversized ranges get equal-width buckets; the rest get one bucket per distinct value.
    """
    value = F.col("value")
    low = F.col("_low")
    high = F.col("_high")
    normalized_value = F.try_divide(value / 2 - low / 2, high / 2 - low / 2)
    # Each endpoint gets its own bucket, so a range shrinks even if its bounds are infinite.
    bucket = (
        F.when(~is_oversized, value)
        .when(value == low, -1)
        .when(value == high, NUM_BUCKETS + 1)
        .otherwise(F.coalesce(F.floor(normalized_value * NUM_BUCKETS), F.lit(0)))
    )
    range_keys = [*keys, "_total", "_below"]
    buckets_df = (
        join_group_aggregates(values_df, ranges_df, keys)
        .filter(value.between(low, high))
        .groupBy(*range_keys, bucket.alias("_slot"))
        .agg(
            F.count("*").alias("_within"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
    )
    cumulative_count = F.sum("_within").over(
        Window.partitionBy(*range_keys).orderBy("_slot")
    )
    target_ranks = [
        round_fn(_get_quantile_position(q))
        for q in probabilities
        for round_fn in (F.floor, F.ceil)
    ]
    return (
        buckets_df.withColumn(
            "_below", F.col("_below") + cumulative_count - F.col("_within")
        )
        .filter(F.exists(F.array(*target_ranks), _contains_rank))
        .drop("_slot")
    )


def _interpolate(probability: float) -> Column:
    position = _get_quantile_position(probability)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    interpolated = lower + (upper - lower) * (position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)
