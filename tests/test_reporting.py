"""Tests for dashboard charts, ad-hoc SQL and the data dictionary."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.lake import GOLD
from voltlake.reporting import adhoc
from voltlake.reporting.dashboard import Chart, dashboard
from voltlake.storage.table import Table


def test_chart_applies_filter_and_limit(spark):
    df = make_df(
        spark, "city string, x int", ("a", 1), ("b", 5), ("b", -9), ("c", 3), (None, 3)
    )
    chart = Chart("best", "t", "sum(x)", "city", where="x > 0", limit=2)
    assert collect_tuples(dashboard({"t": df}, [chart])) == [
        ("best", "b", 5.0),
        ("best", "c", 3.0),
    ]


def test_dashboard_filters_apply_with_and_without_time_grain(spark):
    rows = zip("aaab", [date(2024, 3, 10), date(2024, 3, 11), None, date(2024, 3, 4)])
    weekly_chart = Chart("weekly", "t", "count(*)", time="at", grain="P1W")
    charts = [Chart("all", "t", "count(*)"), weekly_chart]
    result_df = dashboard(
        {"t": make_df(spark, "city string, at date", *rows)}, charts, {"city": ["a"]}
    )
    weekly_rows = [
        ("weekly", "P1W", datetime(2024, 3, day), None, 1.0) for day in (4, 11)
    ]
    assert_rows_equal(result_df, [("all", None, None, None, 3.0), *weekly_rows])


def test_preview_executes_query_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 50, 1, 1).mapInArrow(count_rows, "id bigint")
    result = adhoc.preview_query(spark, {"t": df}, "SELECT * FROM t; -- all of it")
    assert (
        collect_tuples(result.rows)
        == collect_tuples(result.rows)
        == [(n + 1, n, 50) for n in range(20)]
    )
    assert rows_read.value == 50


def test_preview_supports_interval_and_map_types(spark):
    query = "SELECT INTERVAL '1' YEAR AS a, make_interval(1, 2, 3) AS b, map(1, 2) AS c"
    strings_df = adhoc.preview_query(spark, {}, query).rows.selectExpr(
        "string(a)", "string(b)", "string(c)"
    )
    assert collect_tuples(strings_df) == [
        ("INTERVAL '1' YEAR", "1 years 2 months 21 days", "{1 -> 2}")
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1",
        "WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT * FROM t",
        "CREATE TABLE made USING parquet LOCATION '{}' AS SELECT 1",
    ],
)
def test_preview_rejects_write_statements(spark, tmp_path, statement):
    assert (
        "SYNTAX"
        in adhoc.preview_query(spark, {}, statement.format(tmp_path / "written")).error
    )
    assert not (tmp_path / "written").exists()


def test_preview_preserves_order_and_reports_total_row_count(spark):
    result = adhoc.preview_query(
        spark, {"t": spark.range(50)}, "SELECT id FROM t ORDER BY id DESC", count=2
    )
    assert collect_tuples(result.rows) == [(1, 49, 50), (2, 48, 50)]


@pytest.mark.parametrize(
    "query",
    ["SELECT 1 AS position, NULL AS a, array(1.5) AS a", "SELECT 'x' WHERE false"],
)
def test_preview_supports_arbitrary_schemas(spark, query):
    preview_df = adhoc.preview_query(spark, {}, query).rows
    assert preview_df.dtypes[1:-1] == spark.sql(query).dtypes
    assert [row[1:-1] for row in preview_df.collect()] == [
        row[:] for row in spark.sql(query).collect()
    ]


@pytest.mark.parametrize(
    ("query", "message"),
    [
        ("SELEC 1", "SYNTAX"),
        ("FROM absent", "NOT_FOUND"),
        ("SELECT 1 / id FROM t", "ZERO"),
    ],
)
def test_failed_query_returns_error_message(spark, query, message):
    result = adhoc.preview_query(spark, {"t": spark.range(2)}, query)
    assert result.rows is None and message in result.error


def test_unreadable_table_is_listed_without_blocking_other_tables(spark, lake):
    df = make_df(spark, "name string", ("",), (None,))
    lake.table(GOLD, "sound").replace(df)
    Table(spark, lake.path(GOLD, "not_parquet"), "json").replace(df)
    assert_rows_equal(
        adhoc.build_data_dictionary(spark, lake.layer(GOLD)),
        [
            ("sound", 1, "name", "string", 1, True),
            ("not_parquet", 0, None, None, None, False),
        ],
    )
    assert adhoc.preview_query(spark, lake.layer(GOLD), "FROM sound").error is None
