"""Data skew tests: partitions stay balanced when a third of the rows share one key."""

import pytest
from pyspark.sql import functions as F

from tests.support import settings, collect_tuples
from voltlake import runtime
from voltlake.models import gold, views
from voltlake.operators import joins
from voltlake.operators.changes import upsert
from voltlake.reviews.sentiment import join_reviews_with_customers
from voltlake.reviews.terms import build_corpus_chunks
from voltlake.sync.modes import backfill_new_columns

ROW_COUNT = 120_000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Lower the size thresholds so that the small test tables are treated as large."""
    monkeypatch.setattr(joins, "HARMLESS_KEY_BYTES", 0)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1_024)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, conf_overrides):
        yield


def table(spark, string_columns="", **column_exprs):
    """Build a DataFrame from SQL expressions over row number ``n``, plus unique-valued ``string_columns``."""
    column_exprs |= dict.fromkeys(string_columns.split(), "string(xxhash64(n))")
    range_df = spark.range(0, ROW_COUNT, numPartitions=16).toDF("n")
    return range_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def skewed_key_expr(key):
    return f"if(n % 3 = 0, {key}, n)"


def customers(spark, id_expr="n"):
    return table(spark, "first_name email city state country", id=id_expr)


def sales(spark, customer_id_expr="n"):
    string_columns = "sale_date payment_method"
    return table(
        spark,
        string_columns,
        id="n",
        customer_id=customer_id_expr,
        vehicle_id="1",
        sale_price="n",
    )


def vehicles(spark):
    return spark.sql("SELECT 1 AS id, 'Zed' AS model_name")


def assert_balanced(df, row_count=ROW_COUNT):
    # Hash every column so that the optimizer cannot eliminate the joins.
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64("*"))
    )
    partition_sizes = [size for _, size, _ in collect_tuples(partition_stats_df)]
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < row_count / 8


def test_detects_hot_keys_including_null(spark):
    assert not joins.hot_keys(customers(spark), "id")
    hot_keys = joins.hot_keys(
        customers(spark, f"if(n % 3 = 1, NULL, {skewed_key_expr(7)})"), "id"
    )
    assert hot_keys == pytest.approx(dict.fromkeys([7, None], 64 / 3 * 4), rel=0.2)


@pytest.mark.parametrize("buyer", [7, "NULL"])
def test_enrichment_is_balanced_with_skewed_sales(spark, buyer):
    inputs = sales(spark, skewed_key_expr(buyer)), customers(spark), vehicles(spark)
    assert_balanced(gold.enriched_sales(*inputs))
    assert_balanced(gold.build_weighted_sales(*inputs))


def test_enrichment_is_balanced_with_skewed_customers(spark):
    enriched_df = gold.enriched_sales(
        sales(spark), customers(spark, skewed_key_expr(7)), vehicles(spark)
    )
    assert_balanced(enriched_df, ROW_COUNT + ROW_COUNT // 3)


@pytest.mark.parametrize("customer", [7, "NULL"])
def test_lifetime_value_and_backfill_are_balanced_with_skewed_customers(
    spark, customer
):
    customers_df = customers(spark, skewed_key_expr(customer))
    assert_balanced(gold.customer_lifetime_value(customers_df, sales(spark)))
    assert_balanced(
        backfill_new_columns(customers_df, table(spark, "tier", id="n"), "id", []).rows
    )


def test_many_to_many_joins_are_balanced(spark):
    customers_df = customers(spark, "if(n < 1500, 7, n)")
    sales_df = sales(spark, "if(n < 1500, 7, n)")
    lifetime_value_df = gold.customer_lifetime_value(customers_df, sales(spark))
    segmentation_df = gold.customer_segmentation(
        customers_df, sales(spark), vehicles(spark)
    )
    expected_count = 1500**2 + ROW_COUNT - 1500
    assert_balanced(
        views.customer_vehicle_insights(lifetime_value_df, segmentation_df),
        expected_count,
    )
    assert_balanced(
        gold.enriched_sales(sales_df, customers_df, vehicles(spark)), expected_count
    )


def test_upsert_is_balanced_and_preserves_unmatched_duplicates(spark):
    target_df = customers(spark, skewed_key_expr(7))
    source_df = customers(spark, f"n + {ROW_COUNT}")
    assert_balanced(upsert(target_df, source_df, ["id"], ["email"]), 2 * ROW_COUNT)


def test_customer_join_is_balanced_with_skewed_reviews(spark):
    segmentation_df = gold.customer_segmentation(
        customers(spark), sales(spark), vehicles(spark)
    )
    reviews_df = table(
        spark, "review_text", customer_id=f"string({skewed_key_expr(7)})"
    )
    assert_balanced(join_reviews_with_customers(reviews_df, segmentation_df))


def test_corpus_sort_is_balanced_with_duplicate_reviews(spark):
    cleaned_df = table(
        spark,
        review_id=f"string({skewed_key_expr(7)})",
        vehicle_model="'m'",
        clean_text="''",
    )
    # The chunk size exceeds any partition size, so each sort partition produces one chunk.
    chunk_sizes = [
        chunk.review_count for chunk in build_corpus_chunks(cleaned_df, 2**33).collect()
    ]
    assert sum(chunk_sizes) == ROW_COUNT and max(chunk_sizes) < ROW_COUNT / 8
