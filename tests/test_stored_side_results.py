"""Tests for the side outputs that jobs write to the lake in addition to their return values."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, read_raw_rows, run_sql, collect_tuples
from voltlake.lake import FAILED_ROWS, REPORTS
from voltlake.plans.queries import gold_refresh, silver_refresh
from voltlake.quality import sql as quality_sql
from voltlake.quality.sql_checks import SqlCheck, run_sql_checks
from voltlake.segmentation import sql as segmentation_sql
from voltlake.segmentation.model import SegmentModel
from voltlake.segmentation.queries import (
    kmeans_centroids,
    rfm_features,
    rfm_standardized,
)
from voltlake.sync.queries import INCREMENT_SCHEMA, sync_incremental_customers


def test_silver_and_gold_refreshes_store_key_check_results(spark, folders, lake):
    silver_refresh(spark, folders["tiny"], lake.root)
    gold_refresh(spark, folders["tiny"], lake.root)
    suites = {
        "silver_keys": quality_sql.SILVER_KEY_TESTS,
        "gold_keys": quality_sql.GOLD_KEY_TESTS,
    }
    for suite, query in suites.items():
        results_df = lake.check_results().filter(F.col("suite") == suite)
        columns = "table_name", "column_name", "check_name", "bigint(value)", "outcome"
        assert_rows_equal(
            results_df.selectExpr(*columns),
            collect_tuples(run_sql(folders["tiny"], query)),
        )


def test_rfm_standardization_stores_scaling_report(spark, folders, lake):
    rfm_standardized(spark, folders["tiny"], lake.root)
    expected = run_sql(folders["tiny"], segmentation_sql.RFM_SCALING_REPORT)
    assert_rows_equal(lake.layer(REPORTS)["rfm_scaling"], collect_tuples(expected))


def test_saved_model_reproduces_training_clusters(spark, folders, lake):
    clusters = kmeans_centroids(spark, folders["tiny"], lake.root)
    model = SegmentModel.load(lake.table(REPORTS, "segment_model"))
    assigned_df = model.assign(rfm_features(spark, folders["tiny"]))
    totals = assigned_df.groupBy("cluster").agg(
        F.count("*"), F.sum(F.col("distance") ** 2)
    )
    assert_rows_equal(
        totals, collect_tuples(clusters.select("cluster", "customer_count", "inertia"))
    )


def test_incremental_sync_records_row_counts_in_journal(spark, folders, lake):
    appended_count = sync_incremental_customers(
        spark, folders["awkward"], lake.root
    ).count()
    updates = read_raw_rows(folders["awkward"], "customer_updates")
    journal = lake.journal("increments", INCREMENT_SCHEMA).read()
    totals = journal.agg(
        F.count_distinct("sync"), F.sum("appended"), F.sum("passed_over")
    )
    sync_count = len({update["extracted_at"] for update in updates})
    assert collect_tuples(totals) == [
        (sync_count, appended_count, len(updates) - appended_count)
    ]


@pytest.mark.parametrize("limit", [2, 9])
def test_sql_checks_store_failed_rows_and_results(spark, lake, limit):
    tables = {"orders": spark.range(4), "known": spark.range(limit)}
    orphan_check = SqlCheck(
        "unknown", "SELECT * FROM orders ANTI JOIN known USING (id)", "id"
    )
    assert run_sql_checks(lake, "sound", tables, [orphan_check]).scan.passed == (
        limit == 9
    )
    assert_rows_equal(
        lake.layer(FAILED_ROWS)["unknown"],
        [(order_id,) for order_id in range(limit, 4)],
    )
    ddl_check = SqlCheck("no query", "DROP VIEW known")
    assert not run_sql_checks(lake, "writing", tables, [ddl_check]).scan.passed
    assert_rows_equal(
        lake.check_results().select("suite", "outcome"),
        [("sound", "pass" if limit == 9 else "fail"), ("writing", "error")],
    )
