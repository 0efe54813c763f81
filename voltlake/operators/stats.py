"""Descriptive statistics. Multi-column operators return one row per ``column_name``."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from voltlake.catalog import Tables
from voltlake.functions.literals import named_column
from voltlake.operators.joins import join_group_aggregates, union_all
from voltlake.operators.quantiles import (
    compute_exact_quantiles,
    unpivot_numeric_columns,
)
from voltlake.runtime import broadcast_if_small, create_small_dataframe

Aggregates = Mapping[str, Column]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
WHISKER_IQR_MULTIPLIER = 1.5


def _aggregate_into_rows(df: DataFrame, row_specs: Iterable[Aggregates]) -> DataFrame:
    """Compute all aggregates in one pass and return one row per entry in ``row_specs``."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("entries")).select(F.inline_outer("entries"))


def aggregate_by_column(
    df: DataFrame, columns: Iterable[str], build_aggregates: Callable[[str], Aggregates]
) -> DataFrame:
    """Compute the aggregates from ``build_aggregates`` in one pass; return one row per column."""
    return _aggregate_into_rows(
        df, ({"column_name": F.lit(c), **build_aggregates(c)} for c in columns)
    )


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, type and non-null count, plus the total row count."""
    dtypes = dict(df.dtypes)
    return aggregate_by_column(
        df,
        dtypes,
        lambda name: {
            "position": F.lit(df.columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "row_count": F.count("*"),
            "non_null_count": F.count(named_column(name)),
        },
    )


def compute_column_totals(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and ``total`` of numeric values or string lengths."""

    def build_aggregates(name: str) -> Aggregates:
        value = named_column(name)
        data_type = df.schema[name].dataType
        amount = F.length(value) if isinstance(data_type, StringType) else F.lit(None)
        amount = value if isinstance(data_type, NumericType) else amount
        total = F.sum(amount.cast("double"))
        return {
            "row_count": F.count("*"),
            "non_null_count": F.count(value),
            "total": total,
        }

    return aggregate_by_column(df, df.columns, build_aggregates)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count and exact distinct count, plus the range of date columns."""
    dtypes = dict(df.dtypes)

    def build_aggregates(name: str) -> Aggregates:
        value = named_column(name)
        is_date = dtypes[name] == "date"
        null_date = F.lit(None).cast("date")
        return {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(value),
            "distinct_count": F.count_distinct(value),
            "earliest": F.min(value) if is_date else null_date,
            "latest": F.max(value) if is_date else null_date,
        }

    return aggregate_by_column(df, dtypes, build_aggregates)


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count without shuffling rows."""

    def build_aggregates(name: str) -> Aggregates:
        value = named_column(name)
        # Hash first so the sketch accepts any type and does not skip empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return {
            "non_null_count": F.count(value),
            "approx_distinct": F.hll_sketch_estimate(sketch),
        }

    return aggregate_by_column(df, columns, build_aggregates)


def value_counts(df: DataFrame, column: str, count_column: str = "count") -> DataFrame:
    """Count the rows for each distinct value of ``column``, including null."""
    return df.groupBy(column).agg(F.count("*").alias(count_column))


def crosstab(
    df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str]
) -> DataFrame:
    """Return zero-filled counts of ``values`` in ``column`` per group, excluding null keys."""
    counts = [F.count_if(F.col(column) == value).alias(value) for value in values]
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*counts)


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and quartiles.

    Nulls are ignored. If ``exact`` is false, the quartiles are approximated with a sketch and the
    table is scanned only once.
    """

    def build_aggregates(name: str) -> Aggregates:
        value = named_column(name).cast("double")
        base_stats = {
            "value_count": F.count(value),
            "mean": F.avg(value),
            "stddev": F.stddev_samp(value),
            "min": F.min(value),
            "max": F.max(value),
        }
        if exact:
            return base_stats
        quartiles = F.percentile_approx(
            value, list(QUARTILES.values()), QUANTILE_ACCURACY
        )
        return base_stats | {label: quartiles[i] for i, label in enumerate(QUARTILES)}

    summary_df = aggregate_by_column(df, columns, build_aggregates)
    if exact:
        summary_df = summary_df.join(
            compute_exact_quantiles(df, columns, QUARTILES), "column_name", "left"
        )
    return summary_df.select(
        "column_name", "value_count", "mean", "stddev", "min", *QUARTILES, "max"
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 50
) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, numbered from 1.

    Bins include their lower edge, and the last bin also includes the maximum. Empty bins are kept,
    and a constant column has a single bin.
    """

    def build_min_max(name: str) -> Aggregates:
        value = named_column(name).cast("double")
        return {"low": F.min(value), "high": F.max(value)}

    bin_rows, bin_exprs = [], []
    for name, low, high in aggregate_by_column(df, columns, build_min_max).collect():
        value = named_column(name)
        num_bins = 0 if low is None else bins if low < high else 1
        edges = [low + (high - low) * i / num_bins for i in range(num_bins)] + [high]
        bin_rows += [
            {
                "column_name": name,
                "bin": i,
                "lower_edge": edges[i - 1],
                "upper_edge": edges[i],
            }
            for i in range(1, num_bins + 1)
        ]
        bin_index = (
            F.floor(bins * (value - low) / (high - low)) if num_bins > 1 else F.lit(0)
        )
        bin_exprs.append(
            F.when(value.isNotNull(), F.least(bin_index + 1, F.lit(bins))).alias(name)
        )

    counts_df = (
        df.unpivot([], bin_exprs, "column_name", "bin")
        .groupBy("column_name", "bin")
        .count()
    )
    schema = "column_name string, bin int, lower_edge double, upper_edge double"
    all_bins_df = create_small_dataframe(df.sparkSession, bin_rows, schema)
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").fillna(
        0, ["count"]
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair; null if either is constant.

    Each pair uses only the rows where both columns are non-null.
    """

    def pearson(col_a: str, col_b: str) -> Column:
        both_non_null = (
            named_column(col_a).isNotNull() & named_column(col_b).isNotNull()
        )
        x, y = (
            F.when(both_non_null, named_column(name)) for name in sorted((col_a, col_b))
        )
        correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.when(both_vary, 1.0 if col_a == col_b else correlation)

    return _aggregate_into_rows(
        df,
        (
            {"column_a": F.lit(a), "column_b": F.lit(b), "correlation": pearson(a, b)}
            for a, b in product(columns, repeat=2)
        ),
    )


def compute_boxplot_stats(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each group and column.

    The whiskers are the most extreme values within 1.5 interquartile ranges of the box.
    """
    keys = [group_column, "column_name"]
    quartiles_df = compute_exact_quantiles(
        df, columns, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [group_column]
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return (
        join_group_aggregates(
            unpivot_numeric_columns(df, columns, [group_column]),
            broadcast_if_small(quartiles_df),
            keys,
        )
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            F.min(F.when(is_inlier, value)).alias("lower_whisker"),
            F.max(F.when(is_inlier, value)).alias("upper_whisker"),
            F.count_if(~is_inlier).alias("outlier_count"),
        )
    )
