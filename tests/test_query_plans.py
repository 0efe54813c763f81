"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tests.support import get_executed_plan, settings
from voltlake import runtime
from voltlake.clustering.kmeans import assign
from voltlake.datasets import Datasets
from voltlake.history.queries import sales_as_of
from voltlake.models import gold
from voltlake.operators.changes import upsert
from voltlake.reporting import queries as reporting
from voltlake.reporting.dashboard import CHARTS, dashboard
from voltlake.reviews import queries as reviews
from voltlake.sources import queries as sources

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_sales_are_aggregated_before_customer_join(spark, folders):
    silver = Datasets(spark, folders["tiny"]).silver
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            gold.customer_lifetime_value(silver["customers"], silver["sales"])
        )
    above_join, _, below_join = plan.partition("SortMergeJoin")
    assert "Aggregate" not in above_join and "partial_sum" in below_join
    assert "Broadcast" not in plan and "payment_method" not in plan


def test_hot_keys_do_not_block_filter_pushdown_or_join_elimination(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(gold, "hot_keys", lambda df, key: {None: 8, 7: 8})
    charts = [
        chart
        for chart in CHARTS
        if chart.name in ("customers_by_state", "sessions_by_city")
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        tables = Datasets(spark, folders["tiny"]).gold
        plan = get_executed_plan(dashboard(tables, charts, reporting.SERVICE_FILTERS))
    scans = re.findall(r"/(\w+)\.parquet.*PushedFilters: (.*), ReadSchema", plan)
    assert {table for table, _ in scans} == {
        "ev_customers",
        "stations",
        "charging_sessions",
    }
    assert all(
        "In(country" in filters
        for table, filters in scans
        if table != "charging_sessions"
    )


def test_broadcast_if_small_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 20_000)
    large_df = spark.range(50_000).selectExpr("xxhash64(id) AS id")
    with settings(spark, NO_BROADCAST_CONF):
        for right_df, is_small in (
            (large_df.filter("id BETWEEN 0 AND 1e15"), True),
            (large_df, False),
        ):
            plan = get_executed_plan(
                spark.range(9).join(runtime.broadcast_if_small(right_df), "id", "left")
            )
            assert ("Broadcast" in plan) == is_small


def test_large_upsert_shuffles_target_once(spark, folders, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    sessions = Datasets(spark, folders["tiny"]).silver["charging_sessions"]
    changes = Datasets(spark, folders["awkward"]).silver["charging_sessions"]
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_executed_plan(upsert(sessions, changes, ["id"], ["end_time"])).count(
                "ReusedEx"
            )
            == 2
        )


@pytest.mark.parametrize(
    ("job", "step", "times"),
    [
        (reporting.top_customers, "TakeOrderedAndProject", 1),
        (reporting.sessions_by_time_grain, "FileScan", 1),
        (reporting.session_quantiles_approx, "FileScan", 1),
        (reporting.customers_by_country, "FileScan", 1),
        (reporting.common_health_issues, "parseJson", 1),
        (sources.discover_feed_schemas, "parseJson", 1),
        (reviews.review_sentiment, "Exchange", 0),
        (reviews.review_sentiment, "regexp_extract_all", 1),
        (reviews.review_clean_text, "Exchange", 0),
        (reviews.review_term_frequencies, "200, Partial", 1),
        (sales_as_of, "EqualTo(load_id", 1),
    ],
)
def test_plan_has_expected_operator_count(spark, folders, job, step, times):
    plan = get_executed_plan(job(spark, folders["tiny"]))
    assert plan.count(step) == times, plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


def test_cluster_assignment_inlines_centroids_without_shuffle(spark):
    plan = get_executed_plan(assign(spark.range(9), ["id"], [(0,), (9,)]))
    assert "Exchange" not in plan and "from_json" not in plan


def test_cluster_filter_does_not_recompute_distances(spark):
    assigned_df = assign(spark.range(9), ["id"], [(0,), (9,)])
    assert get_executed_plan(assigned_df.filter("cluster = 1")).count("least(") == 1
