"""Table discovery and ad-hoc SQL queries."""

import logging
import re
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.catalog import Tables, register_temp_view
from voltlake.operators.stats import profile_completeness
from voltlake.runtime import (
    DATA_ERRORS,
    checkpoint_rows,
    run_concurrently,
    summarize_error,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

DICTIONARY_SCHEMA = (
    "table_name string, position int, column_name string, data_type string, "
    "non_null_count bigint, readable boolean"
)
TRAILING_SEMICOLON = re.compile(r";(?:[\s;]|--[^\n'\"]*+)*+\Z")
# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
PARTITION_ROW_INDEX_MASK = 2**33 - 1


class QueryResult(NamedTuple):
    """The rows returned by a query, or its error message if it failed."""

    rows: DataFrame | None
    error: str | None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the result rows, or a single row containing the ``error`` message."""
        if self.rows is None:
            return create_small_dataframe(
                spark, [{"error": self.error}], "error string"
            )
        return self.rows


def build_data_dictionary(spark: SparkSession, tables: Tables) -> DataFrame:
    """List each table's columns with their data types and non-null counts.

    An unreadable table is reported as a single row at position 0 instead of raising an error.
    """

    def profile_table(name: str) -> list[dict]:
        try:
            profiles = profile_completeness(tables[name]).collect()
        except DATA_ERRORS as error:
            log.warning("Table %s is unreadable: %s", name, summarize_error(error))
            return [{"table_name": name, "position": 0, "readable": False}]
        return [
            {"table_name": name, "readable": True, **profile.asDict()}
            for profile in profiles
        ]

    return create_small_dataframe(
        spark, chain(*run_concurrently(spark, profile_table, tables)), DICTIONARY_SCHEMA
    )


def preview(df: DataFrame, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows in their existing order, with ``position`` and ``total_rows``.

    The input is evaluated once. Each task counts its rows and shuffles only the first ``count``.
    """
    aliases = [f"_{i}" for i in range(len(df.columns))]
    indexed_df = df.toDF(*aliases).withColumn("at", F.monotonically_increasing_id())
    in_partition_head = F.col("at").bitwiseAND(PARTITION_ROW_INDEX_MASK) < count
    head_rows = F.collect_list(F.when(in_partition_head, F.struct("at", *aliases)))
    sorted_rows = F.array_sort(
        head_rows, lambda x, y: F.signum(x.at - y.at).cast("int")
    )
    summary_df = indexed_df.agg(
        F.slice(sorted_rows, 1, count).alias("rows"), F.count("*").alias("total")
    )
    return (
        checkpoint_rows(summary_df)
        .select(F.posexplode("rows"), "total")
        .select(F.col("pos") + 1, *(F.col("col")[alias] for alias in aliases), "total")
        .toDF("position", *df.columns, "total_rows")
    )


def run_query(spark: SparkSession, tables: Tables, query: str) -> DataFrame:
    """Run a SQL query against the tables. Non-query statements raise a syntax error.

    This guards against mistakes but is not a security boundary: a query can still call any function
    with the session's full privileges.
    """
    # Loading a table is slow and may fail, so only register those mentioned in the query.
    for name in set(tables) & set(re.findall(r"\w+", query.lower())):
        register_temp_view(tables[name], name)
    # In Spark's SQL grammar, only a query can start with a parenthesis.
    return spark.sql(f"({TRAILING_SEMICOLON.sub('', query)}\n)")


def try_run_query(
    spark: SparkSession,
    tables: Tables,
    query: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> QueryResult:
    """Run a query and apply ``materialize`` to it, returning the result or the error message."""
    try:
        return QueryResult(materialize(run_query(spark, tables, query)), None)
    except DATA_ERRORS as error:
        return QueryResult(None, summarize_error(error))


def preview_query(
    spark: SparkSession, tables: Tables, query: str, count: int = 20
) -> QueryResult:
    """Run a SQL query against the tables and preview its result."""
    return try_run_query(spark, tables, query, lambda df: preview(df, count))
