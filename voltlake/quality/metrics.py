"""Table metrics for data quality checks. Strings are always compared exactly, without trimming."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.catalog import Tables
from voltlake.functions.calendar import seconds_between
from voltlake.functions.literals import timestamp_ntz_literal
from voltlake.functions.numeric import percent
from voltlake.functions.parsing import is_full_match
from voltlake.operators.joins import find_orphan_keys

EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"


@dataclass(frozen=True)
class Metric:
    """A numeric table metric. ``value`` builds the aggregate expression that computes it.

    ``rows`` is an optional transform applied first, such as a group-by or join. It receives the
    table and its layer's tables. Metrics on a table with the same ``rows`` (or none) share a pass.
    """

    name: str
    columns: tuple[str, ...]
    value: Callable[[], Column]
    rows: Callable[[DataFrame, Tables], DataFrame] | None = None
    # The value to compare against the thresholds, if it differs from the reported value.
    graded: Callable[[], Column] | None = None


def is_missing(column: str) -> Column:
    """Return whether the value is null or an empty string."""
    value = F.col(column)
    return value.isNull() | (
        (F.typeof(value) == "string") & (value.cast("string") == "")
    )


def is_malformed(column: str, pattern: str) -> Column:
    """Return whether the value is present but does not fully match ``pattern``."""
    return ~is_missing(column) & ~is_full_match(F.col(column), pattern)


def is_disallowed(column: str, allowed_values: Sequence[str]) -> Column:
    """Return whether the value is present but not in ``allowed_values``."""
    return ~is_missing(column) & ~F.col(column).isin(*allowed_values)


def _percent_of_rows(condition: Column) -> Column:
    return percent(F.count_if(condition), F.count("*"))


def row_count() -> Metric:
    """Count all rows."""
    return Metric("row_count", (), lambda: F.count("*"))


def null_count(column: str) -> Metric:
    """Count rows whose value is null. Empty strings do not count as null."""
    return Metric("null_count", (column,), lambda: F.count_if(F.isnull(column)))


def missing_count(column: str) -> Metric:
    """Count rows whose value is null or an empty string."""
    return Metric("missing_count", (column,), lambda: F.count_if(is_missing(column)))


def missing_percent(column: str) -> Metric:
    """Compute `missing_count` as a percentage of all rows."""
    return Metric(
        "missing_percent", (column,), lambda: _percent_of_rows(is_missing(column))
    )


def malformed_count(column: str, pattern: str) -> Metric:
    """Count rows whose value is present but does not fully match a regular expression."""
    return Metric(
        "invalid_count", (column,), lambda: F.count_if(is_malformed(column, pattern))
    )


def disallowed_count(column: str, allowed_values: Sequence[str]) -> Metric:
    """Count rows whose value is present but not in ``allowed_values``."""
    return Metric(
        "invalid_count",
        (column,),
        lambda: F.count_if(is_disallowed(column, allowed_values)),
    )


def disallowed_percent(column: str, allowed_values: Sequence[str]) -> Metric:
    """Compute `disallowed_count` as a percentage of all rows."""
    return Metric(
        "invalid_percent",
        (column,),
        lambda: _percent_of_rows(is_disallowed(column, allowed_values)),
    )


def unlisted_values(column: str, allowed_values: Sequence[str]) -> Metric:
    """Count distinct non-null values that are not in ``allowed_values``."""
    return Metric(
        "unlisted_values",
        (column,),
        lambda: F.count_distinct(column),
        lambda df, _: df.filter(~F.col(column).isin(*allowed_values)),
    )


def _count_duplicate_keys(columns: Sequence[str]) -> Column:
    all_non_null = reduce(and_, map(F.isnotnull, columns))
    return F.count_if(all_non_null & (F.col("copies") > 1))


@cache
def _count_rows_by(
    columns: tuple[str, ...],
) -> Callable[[DataFrame, Tables], DataFrame]:
    return lambda df, _: df.groupBy(*columns).agg(F.count("*").alias("copies"))


def null_key_count(column: str) -> Metric:
    """Compute `null_count`, reusing the group-by of the column's `duplicate_count`."""
    return Metric(
        "null_count",
        (column,),
        lambda: F.coalesce(F.sum(F.when(F.isnull(column), F.col("copies"))), F.lit(0)),
        _count_rows_by((column,)),
    )


def duplicate_count(*columns: str) -> Metric:
    """Count distinct keys that occur more than once, ignoring keys that contain a null."""
    return Metric(
        "duplicate_count",
        columns,
        lambda: _count_duplicate_keys(columns),
        _count_rows_by(columns),
    )


def duplicate_percent(*columns: str) -> Metric:
    """Compute `duplicate_count` as a percentage of all rows."""
    return Metric(
        "duplicate_percent",
        columns,
        lambda: percent(_count_duplicate_keys(columns), F.sum("copies")),
        _count_rows_by(columns),
    )


def orphan_count(column: str, parent_table: str, parent_key: str) -> Metric:
    """Count rows whose non-null foreign key has no matching ``parent_key`` in ``parent_table``."""
    return Metric(
        "orphan_count",
        (column,),
        lambda: F.coalesce(F.sum("copies"), F.lit(0)),
        lambda df, tables: find_orphan_keys(
            df, column, tables[parent_table], parent_key
        ),
    )


def minimum(column: str) -> Metric:
    """Compute the minimum non-null value."""
    return Metric("min", (column,), lambda: F.min(column))


def maximum(column: str) -> Metric:
    """Compute the maximum non-null value."""
    return Metric("max", (column,), lambda: F.max(column))


def average(column: str) -> Metric:
    """Compute the mean of the non-null values."""
    return Metric("avg", (column,), lambda: F.avg(column))


def deviation(column: str) -> Metric:
    """Compute the sample standard deviation of the non-null values."""
    return Metric("stddev", (column,), lambda: F.stddev_samp(column))


def age_seconds(column: str, now: datetime) -> Metric:
    """Compute the whole seconds elapsed from the latest timestamp to ``now``."""
    return Metric(
        "freshness",
        (column,),
        lambda: seconds_between(
            F.max(column).cast("timestamp_ntz"), timestamp_ntz_literal(now)
        ),
    )


def absent_columns(*required: str) -> Metric:
    """Count required columns missing from the schema, ignoring case. No rows are read."""

    def build_missing_column_rows(df: DataFrame, _: Tables) -> DataFrame:
        actual_columns = {name.lower() for name in df.columns}
        return df.sparkSession.range(
            sum(name.lower() not in actual_columns for name in required)
        )

    return Metric(
        "absent_columns", required, lambda: F.count("*"), build_missing_column_rows
    )


def failed_rows(condition: str) -> Metric:
    """Count rows that match a SQL failure condition."""
    return Metric("failed_rows", (), lambda: F.count_if(F.expr(condition)))
