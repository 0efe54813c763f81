"""Tests for model behavior not covered by the comparison with reference SQL."""

import pytest

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.datasets import Datasets
from voltlake.lake import GOLD, REPORTS, SILVER
from voltlake.models import gold, queries, silver, views
from voltlake.runtime import DATA_ERRORS
from voltlake.sources.feeds import FEEDS


def test_strict_mode_rejects_unparseable_price_but_allows_null(spark):
    def parse_sale(price):
        bronze_df = make_df(
            spark, FEEDS["sales"].schema, (1, 1, 1, "soon", price, "Cash")
        )
        return collect_tuples(
            silver.sales(bronze_df, strict=True).select("sale_date", "sale_price")
        )

    assert parse_sale(None) == [(None, None)]
    with pytest.raises(DATA_ERRORS, match="Unreadable sale_price: 'pending'"):
        parse_sale("pending")


def test_bigint_multiplication_raises_on_overflow(spark):
    counts_df = make_df(spark, "sales bigint, reviews bigint", (4 * 10**9, 3 * 10**9))
    with pytest.raises(DATA_ERRORS, match="ARITHMETIC_OVERFLOW"):
        collect_tuples(counts_df.selectExpr("sales * reviews"))


def test_failed_strict_job_writes_no_table(spark, folders, lake):
    with pytest.raises(DATA_ERRORS, match="Unreadable reviewdate"):
        queries.silver_product_reviews(
            spark, folders["awkward"], lake.root, strict=True
        )
    assert not lake.table(SILVER, "product_reviews").exists()


def test_unparseable_values_are_reported_with_counts(spark, folders, lake):
    silver_df = queries.silver_sales(spark, folders["awkward"], lake.root)
    report = collect_tuples(lake.table(REPORTS, "unreadable_sales").read())
    bronze_df = Datasets(spark, folders["awkward"]).bronze["sales"]
    unparseable_count = (
        silver_df.filter("sale_price IS NULL").count()
        - bronze_df.filter("sale_price IS NULL").count()
    )
    assert ("sale_price", "1e999", 1) in report
    assert (
        sum(count for column, _, count in report if column == "sale_price")
        == unparseable_count
    )


def test_rerun_overwrites_gold_table(spark, folders, lake):
    first_run_rows = collect_tuples(
        queries.customers_gold(spark, folders["tiny"], lake.root)
    )
    queries.customers_gold(spark, folders["tiny"], lake.root)
    assert_rows_equal(lake.layer(GOLD)["customers_gold"], first_run_rows)


def test_view_is_queryable_by_name(spark, folders):
    view_df = queries.station_performance(spark, folders["tiny"])
    assert_rows_equal(
        spark.sql("SELECT * FROM station_performance"), collect_tuples(view_df)
    )


def test_usage_counts_sale_review_pairs_and_units_sold_counts_sales(spark):
    vehicle_schema = "id int, model_name string, model_type string, year int"
    inputs = (
        make_df(spark, vehicle_schema, (1, "Zed", "SUV", 2020)),
        make_df(spark, "id int, vehicle_id int", (1, 1), (2, 1)),
        make_df(
            spark,
            "vehicle_model string, rating int",
            ("Zed", 3),
            ("Zed", 5),
            ("Zed", None),
        ),
    )
    assert_rows_equal(gold.vehicle_usage(*inputs), [(1, "Zed", "SUV", 2020, 6, 4.0)])
    assert_rows_equal(
        gold.vehicle_units_sold(*inputs), [(1, "Zed", "SUV", 2020, 2, 3, 4.0)]
    )


def test_per_model_ratings_join_preserves_sales_row_count(spark, folders):
    tables = Datasets(spark, folders["awkward"]).gold
    sales_df = tables["enriched_sales"]
    rated_sales_df = views.sales_with_ratings(
        sales_df, tables["vehicle_usage"], per_model=True
    )
    assert rated_sales_df.count() == sales_df.count()
