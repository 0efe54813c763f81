"""End-to-end jobs that run on a directory of raw tables and each return a report.

Jobs write to the lake at ``lake_root``, or to a scratch lake if none is given.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.clustering.kmeans import SEED
from voltlake.datasets import Datasets
from voltlake.functions.literals import lookup
from voltlake.history.loads import MAIN_BRANCH
from voltlake.lake import BRONZE, GOLD, REPORTS, SILVER, Lake
from voltlake.models.gold import NEEDS_ATTENTION
from voltlake.operators.joins import union_all
from voltlake.operators.stats import (
    profile_completeness,
    compute_column_totals,
    count_table_rows,
)
from voltlake.plans.impact import compute_branch_impact
from voltlake.plans.ingest import ingest
from voltlake.plans.refresh import (
    MODELS,
    UNPARSEABLE_VALUES,
    Refresh,
    RefreshPlan,
    check_layers,
    refresh,
)
from voltlake.plans.reviews import analyze_reviews
from voltlake.plans.segmentation import segment_customers
from voltlake.quality.checks import Scan, count_outcomes
from voltlake.runtime import run_concurrently, repartition_if_few_files
from voltlake.segmentation.rfm import rfm_features

# One control total per gold table, for quickly comparing two builds.
CONTROL_TOTALS = {
    "customers_gold": "count(country_code)",
    "customer_lifetime_value": "sum(total_transactions)",
    "customer_segmentation": "sum(total_purchases)",
    "enriched_sales": "count(customer_name)",
    "vehicle_usage": "sum(total_sales)",
    "charging_station_utilization": "sum(total_sessions)",
    "vehicle_health_analysis": f"count_if(health_status = '{NEEDS_ATTENTION}')",
}
CHECK_COLUMNS = ("table_name", "metric", "column_name", "value", "outcome")
# Default versions to build, each as a (branch, as-of timestamp) pair.
SAMPLE_VERSIONS = {
    "dev": ("dev", None),
    "earlier": (MAIN_BRANCH, datetime(2024, 12, 15, 14, 30)),
}


def _refresh(lake: Lake, data_dir: str, **options) -> Refresh:
    return refresh(lake, RefreshPlan(source=data_dir, **options)).require_tables()


def _ensure_lake_layers(
    spark: SparkSession, data_dir: str, lake_root: str | None, *layers: str
) -> Lake:
    """Build any of ``layers`` that have no tables yet, then return the lake."""
    lake = Lake.at(spark, lake_root)
    if missing_layers := tuple(layer for layer in layers if not lake.layer(layer)):
        _refresh(lake, data_dir, layers=missing_layers)
    return lake


def _layer_passed(scans: dict[str, Scan]) -> Column:
    passed_by_layer = {layer: scan.passed for layer, scan in scans.items()}
    return lookup(F.col("layer"), passed_by_layer).alias("layer_passed")


def silver_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild silver, run its key tests, and report the completeness of each stored column."""
    run = _refresh(Lake.at(spark, lake_root), data_dir, layers=[SILVER], key_tests=True)
    silver_tables = run.layer(SILVER)
    return union_all(
        profile_completeness(silver_tables[name]).select(
            F.lit(name).alias("table_name"),
            "column_name",
            "row_count",
            "non_null_count",
        )
        for name in MODELS[SILVER]
    )


def gold_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild gold from stored silver, run key tests, and report row counts and control totals."""
    lake = _ensure_lake_layers(spark, data_dir, lake_root, SILVER)
    gold_tables = _refresh(lake, data_dir, layers=[GOLD], key_tests=True).layer(GOLD)
    return union_all(
        gold_tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.expr(total_expr), F.lit(0)).alias("control_total"),
        )
        for name, total_expr in CONTROL_TOTALS.items()
    )


def full_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild silver and gold without quality gates, and report table row counts for all layers."""
    run = _refresh(Lake.at(spark, lake_root), data_dir)
    bronze_counts_df = count_table_rows(run.bronze).select(
        F.lit(BRONZE).alias("layer"), "*"
    )
    return bronze_counts_df.unionByName(
        run.journal("run_tables").select(bronze_counts_df.columns)
    )


def landed_files_to_gold(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Process a batch of landed files through bronze, silver and gold, and report on each table.

    Silver tables also report the number of source values that could not be parsed.
    """
    lake = Lake.at(spark, lake_root)
    ingest(
        lake,
        repartition_if_few_files(Datasets(spark, data_dir).read("delivery_files")),
        convert=True,
    )
    run = refresh(lake, RefreshPlan())
    report = lake.table(REPORTS, UNPARSEABLE_VALUES)
    failures_by_feed = (
        dict(report.read().groupBy("feed").sum("row_count").collect())
        if report.exists()
        else {}
    )
    failures_by_table = {
        name: failures_by_feed.get(model.inputs[0], 0)
        for name, model in MODELS[SILVER].items()
    }
    failure_count = (
        lookup(F.col("table_name"), failures_by_table)
        .cast("bigint")
        .alias("unreadable_values")
    )
    return run.journal("run_tables")[
        "layer", "table_name", "status", "row_count", failure_count
    ]


def refresh_from_branch(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    versions: Mapping[str, tuple[str, datetime | None]] = SAMPLE_VERSIONS,
) -> DataFrame:
    """Build silver and gold for each branch or point in time, and report column totals.

    Each version is built separately from production.
    """
    lake = Lake.at(spark, lake_root)

    def build_version(version: str) -> DataFrame:
        branch, as_of = versions[version]
        run = _refresh(lake, data_dir, branch=branch, as_of=as_of)
        return union_all(
            compute_column_totals(run.layer(layer)[name]).select(
                F.lit(version).alias("version"),
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                "column_name",
                F.lit(loads.get(model.inputs[0])).cast("bigint").alias("load_id"),
                "row_count",
                "non_null_count",
                "total",
            )
            for layer, loads in ((SILVER, run.loads), (GOLD, {}))
            for name, model in MODELS[layer].items()
        )

    return union_all(run_concurrently(spark, build_version, versions))


def branch_impact_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Report how many rows each non-main branch would add, remove and change in each gold table."""
    datasets = Datasets(spark, data_dir)
    return compute_branch_impact(
        Lake.at(spark, lake_root), datasets.read("load_log"), datasets.bronze_at
    )


def silver_refresh_checked(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild silver and report the result of each quality gate check."""
    run = _refresh(Lake.at(spark, lake_root), data_dir, layers=[SILVER], gated=True)
    return run.gates[SILVER].to_frame().select(*CHECK_COLUMNS)


def gold_refresh_checked(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild gold from stored silver and report the result of each quality gate check."""
    lake = _ensure_lake_layers(spark, data_dir, lake_root, SILVER)
    run = _refresh(lake, data_dir, layers=[GOLD], gated=True)
    return run.gates[GOLD].to_frame().select(*CHECK_COLUMNS)


def full_refresh_gated(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild silver and gold with a quality gate after each, and report each stage's status."""
    run = refresh(Lake.at(spark, lake_root), RefreshPlan(gated=True, source=data_dir))
    return run.journal("run_stages").drop("run_id", "attempt", "recorded_at")


def quality_scan_only(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count quality check outcomes for each stored table, building any missing layers first."""
    scans = check_layers(_ensure_lake_layers(spark, data_dir, lake_root, SILVER, GOLD))
    results_df = union_all(
        scan.to_frame().withColumn("layer", F.lit(layer))
        for layer, scan in scans.items()
    )
    outcome_counts_df = count_outcomes(results_df, "layer", "table_name").drop(
        "all_passed"
    )
    return outcome_counts_df.select("*", _layer_passed(scans))


def quarantine_then_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine invalid rows, run the rest through both quality gates, and report per table."""
    run = _refresh(Lake.at(spark, lake_root), data_dir, gated=True, quarantine=True)
    return run.journal("run_tables").select(
        "layer", "table_name", "row_count", "quarantined_rows", _layer_passed(run.gates)
    )


def customer_segments_export(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    k: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Recompute segments for all buyers, export them as CSV, and return the exported customers."""
    silver_tables = Datasets(spark, data_dir).silver
    features_df = rfm_features(silver_tables["customers"], silver_tables["sales"])
    return segment_customers(
        features_df, Lake.at(spark, lake_root).path(REPORTS), k, seed
    ).customers


def review_analysis_report(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export ratings, top terms and labelled reviews, and return the sentiment breakdowns."""
    datasets = Datasets(spark, data_dir)
    return analyze_reviews(
        datasets.silver["product_reviews"],
        datasets.gold["customer_segmentation"],
        datasets.read("review_lexicon"),
        Lake.at(spark, lake_root).path(REPORTS),
    ).sentiment_breakdowns
