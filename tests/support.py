"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltlake.runtime import create_small_dataframe

# Suffixes of columns rounded to two decimal places, where ties may round up or down.
ROUNDED_SUFFIXES = ("_per_session", "y_mean", "y_median", "customer_value")


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def collect_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def read_raw_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_rows_equal(
    actual, expected: Iterable[tuple], rounded_indices: Iterable[int] = ()
) -> None:
    """Assert that rows match in any order. Float tolerance is 1e-9, or 0.01 in ``rounded_indices`` columns."""
    rounded_indices = set(rounded_indices)

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        doubles = [
            (i in rounded_indices, float(f"{x:.9g}"))
            for i, x in enumerate(row)
            if type(x) is float
        ]
        return (
            exact_values,
            [value is None for value in row],
            sorted(doubles, key=lambda pair: pair[0]),
        )

    def values_match(index: int, left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left,
                right,
                rel_tol=1e-9,
                abs_tol=0.0101 if index in rounded_indices else 1e-9,
            )
        return left == right

    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        if len(left) != len(right) or not all(
            map(values_match, range(len(left)), left, right)
        ):
            raise AssertionError(
                f"{left} is not {right}; {len(actual_rows)} rows for {len(expected_rows)}"
            )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    rounded_indices = [
        i
        for i, name in enumerate(actual.column_names)
        if name.endswith(ROUNDED_SUFFIXES)
    ]
    assert_rows_equal(actual, collect_tuples(expected), rounded_indices)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
