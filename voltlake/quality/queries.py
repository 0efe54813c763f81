"""Data quality jobs that run against a directory of raw tables.

Suites write their results to the lake at ``lake_root``, or a temporary lake, and log the outcome.
"""

from collections import ChainMap
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.datasets import Datasets
from voltlake.functions.parsing import INTEGER
from voltlake.history.loads import MAIN_BRANCH, filter_loads, with_row_counts
from voltlake.lake import SILVER, Lake
from voltlake.operators.joins import find_orphan_rows, union_all
from voltlake.quality import metrics, monitors, suites
from voltlake.quality.checks import Check, Scan
from voltlake.quality.quarantine import split_invalid_rows
from voltlake.quality.sql_checks import SqlCheck, run_sql_checks
from voltlake.runtime import run_concurrently

# Use a fixed reference time by default so that freshness results are reproducible.
DEFAULT_REFERENCE_TIME = datetime(2025, 1, 1, 9)

# Cross-table checks. The last is deliberately broken to show that errors are isolated per check.
CROSS_TABLE_CHECKS = (
    SqlCheck(
        "short_five_star",
        f"SELECT * FROM product_reviews WHERE {suites.SHORT_FIVE_STAR_REVIEW}",
        "review_id",
    ),
    SqlCheck(
        "review_without_purchase",
        rf"""
        WITH bought AS (
            SELECT DISTINCT sales.customer_id AS buyer_id, model_name
            FROM sales JOIN vehicles ON vehicles.id = vehicle_id
        )
        SELECT * FROM product_reviews
        ANTI JOIN bought
          ON buyer_id = try_cast(regexp_extract(customer_id, r'\A{INTEGER}\z', 0) AS bigint)
         AND model_name = vehicle_model
        """,
        "review_id",
    ),
    SqlCheck(
        "session_at_closed_station",
        """
        SELECT * FROM charging_sessions
        WHERE station_id IN (
            SELECT id FROM stations WHERE operational_status IN ('Inactive', 'Planned')
        )
        """,
        "id",
    ),
    SqlCheck("broken", "SELECT * FROM no_such_table"),
)


def _format_key_test_results(scan: Scan) -> DataFrame:
    return scan.to_frame().select(
        "table_name",
        "column_name",
        F.col("check_name").alias("test"),
        F.col("value").cast("bigint").alias("failures"),
        "outcome",
    )


def _get_sales_loads(datasets: Datasets) -> DataFrame:
    main_loads_df = filter_loads(datasets.read("load_log"), "sales", MAIN_BRANCH)
    return with_row_counts(main_loads_df, datasets.read("sales_history"))


def silver_key_tests(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return failure counts for the silver key, accepted-values and relationship tests."""
    lake = Lake.at(spark, lake_root)
    silver = Datasets(spark, data_dir).silver
    return _format_key_test_results(
        lake.check("silver_keys", silver, suites.SILVER_KEY_TESTS)
    )


def gold_key_tests(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return failure counts for the gold key tests."""
    lake = Lake.at(spark, lake_root)
    gold = Datasets(spark, data_dir).gold
    return _format_key_test_results(
        lake.check("gold_keys", gold, suites.GOLD_KEY_TESTS)
    )


def advanced_quality_checks(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    now: datetime = DEFAULT_REFERENCE_TIME,
) -> DataFrame:
    """Return the results of the freshness, schema, volume, distribution and rule checks."""
    datasets = Datasets(spark, data_dir)
    tables = ChainMap({"sales_loads": _get_sales_loads(datasets)}, datasets.silver)
    scan = Lake.at(spark, lake_root).check(
        "advanced", tables, suites.advanced_checks(now)
    )
    return scan.to_frame().select("check_no", "value", "outcome")


def failing_checks_drill(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run checks that are expected to fail, to verify that failures are reported."""
    lake = Lake.at(spark, lake_root)
    silver = Datasets(spark, data_dir).silver
    scan = lake.check("drill", silver, suites.DRILL_CHECKS)
    return scan.to_frame().select("check_no", "table_name", "value", "outcome")


def sales_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count of each sales load on the main branch with earlier loads."""
    return monitors.detect_volume_anomalies(_get_sales_loads(Datasets(spark, data_dir)))


def feed_freshness(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_REFERENCE_TIME
) -> DataFrame:
    """Return the age of the latest record in each feed that has a date or timestamp column."""
    datasets = Datasets(spark, data_dir)
    reviews_df = datasets.silver["product_reviews"].withColumnRenamed(
        "review_date", "reviewdate"
    )
    feeds = [
        ("charging_sessions", "start_time", datasets.silver["charging_sessions"]),
        ("customer_updates", "updated_at", datasets.read("customer_updates")),
        ("vehicle_sales", "sale_date", datasets.silver["sales"]),
        ("product_reviews", "reviewdate", reviews_df),
    ]
    return union_all(
        monitors.freshness(df, column, now).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column, df in feeds
    )


def short_five_star_reviews(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    condition: str = suites.SHORT_FIVE_STAR_REVIEW,
) -> DataFrame:
    """Return suspicious reviews matching ``condition`` and record their count as a check result."""
    silver = Datasets(spark, data_dir).silver
    check = Check(
        "product_reviews",
        metrics.failed_rows(condition),
        suites.EQUALS_ZERO,
        name=condition,
    )
    Lake.at(spark, lake_root).check("suspicious_reviews", silver, [check])
    return silver["product_reviews"].filter(condition)


def orphan_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return sales that reference an unknown customer and record their count as a check result."""
    silver = Datasets(spark, data_dir).silver
    orphans_df = find_orphan_rows(
        silver["sales"], "customer_id", silver["customers"], "id"
    )
    check = Check("orphan_sales", metrics.row_count(), suites.EQUALS_ZERO)
    Lake.at(spark, lake_root).check(
        "orphan_sales", {"orphan_sales": orphans_df}, [check]
    )
    return orphans_df


def sql_failed_rows_checks(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    checks: Sequence[SqlCheck] = CROSS_TABLE_CHECKS,
) -> DataFrame:
    """Count failed rows and keys per SQL check on stored silver tables, building any missing."""
    lake = Lake.at(spark, lake_root)
    silver = Datasets(spark, data_dir).silver
    missing = set(silver) - set(lake.layer(SILVER))
    run_concurrently(
        spark, lambda name: lake.table(SILVER, name).replace(silver[name]), missing
    )
    return run_sql_checks(lake, "sql_checks", lake.layer(SILVER), checks).report


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid silver rows by table and quarantine reason, to show what to fix upstream."""
    silver = Datasets(spark, data_dir).silver

    def explode_reasons(table: str) -> DataFrame:
        quarantined_df = split_invalid_rows(silver[table], table).quarantined
        return quarantined_df.select(
            F.lit(table).alias("table_name"), F.explode("reasons").alias("reason")
        )

    reasons_df = union_all(run_concurrently(spark, explode_reasons, silver))
    return reasons_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("row_count")
    )
