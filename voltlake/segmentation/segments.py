"""Assign segment names to customer clusters and build the segment reports.

Window functions here run on aggregates with one row per cluster, never on customer-level rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.clustering.scores import ClusterScores
from voltlake.functions.literals import lookup
from voltlake.functions.numeric import percent
from voltlake.operators.quantiles import compute_exact_quantiles
from voltlake.operators.ranking import average_rank, running_total, share_of_total
from voltlake.segmentation.rfm import FEATURES, SCALED_FEATURES
from voltlake.sources.files import export_csv

# Ordered from best to worst. Clusters ranked after the fifth all get the last name.
SEGMENT_NAMES = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "At Risk",
    "Lost Customers",
)
SEGMENT_PRIORITIES = {
    name: priority for priority, name in enumerate(SEGMENT_NAMES, start=1)
}
PARETO_PERCENT = 80

MEAN_MEDIAN_COLUMNS = [
    f"{feature}_{stat}" for feature in FEATURES for stat in ("mean", "median")
]


def rank_clusters(customers: DataFrame) -> DataFrame:
    """Return each cluster's size, rounded feature means, ``rank_sum`` and ``cluster_name``.

    Clusters are ranked on each mean (recency ascending, frequency and monetary descending), then
    assigned segment names in order of their summed ranks.
    """
    rank_sum = sum(
        average_rank(F.col(f"{feature}_mean"), descending=feature != "recency")
        for feature in FEATURES
    )
    rank = F.row_number().over(Window.orderBy("rank_sum", "cluster"))
    segment_name = F.element_at(
        F.lit(list(SEGMENT_NAMES)), F.least(rank, F.lit(len(SEGMENT_NAMES)))
    )
    return (
        _totals(customers, "cluster")
        .withColumn("rank_sum", rank_sum)
        .withColumn("cluster_name", segment_name)
    )


def assign_segment_names(customers: DataFrame) -> DataFrame:
    """Add ``cluster_name`` and a 1-based ``segment_priority`` to each clustered customer."""
    cluster_names = dict(
        rank_clusters(customers).select("cluster", "cluster_name").collect()
    )
    segmented = customers.withColumn(
        "cluster_name", lookup(F.col("cluster"), cluster_names).cast("string")
    )
    return segmented.withColumn(
        "segment_priority", lookup(F.col("cluster_name"), SEGMENT_PRIORITIES)
    )


def cluster_profile(customers: DataFrame) -> DataFrame:
    """Return each cluster's size, customer share, feature means, exact medians and name."""
    return (
        rank_clusters(customers)
        .withColumn("percentage", F.round(share_of_total(F.col("customer_count")), 1))
        .join(_compute_feature_medians(customers, "cluster"), "cluster")
        .select(
            "cluster",
            "customer_count",
            "percentage",
            *MEAN_MEDIAN_COLUMNS,
            "rank_sum",
            "cluster_name",
        )
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, feature means and medians, and revenue share, to two decimals."""
    return (
        _totals(segmented, "cluster_name")
        .withColumn(
            "revenue_contribution_pct", F.round(share_of_total(F.col("revenue")), 2)
        )
        .join(_compute_feature_medians(segmented, "cluster_name"), "cluster_name")
        .select(
            "cluster_name",
            "customer_count",
            *MEAN_MEDIAN_COLUMNS,
            F.round("revenue", 2).alias("monetary_sum"),
            "revenue_contribution_pct",
            F.col("monetary_mean").alias("avg_customer_value"),
        )
    )


def export_summary(summary: DataFrame, output_dir: str) -> str:
    """Write a `segment_summary` as CSV, sorted by descending revenue share, and return its path."""
    return export_csv(
        summary, output_dir, [F.desc("revenue_contribution_pct"), "cluster_name"]
    )


def segment_comparison(segmented: DataFrame) -> DataFrame:
    """Return each segment's feature means, raw and as a percentage of the global customer maximum.

    Normalized recency is inverted so that higher is better for all three features.
    """
    segments = segmented.groupBy("cluster_name").agg(
        F.count("*").alias("customer_count"),
        *(F.avg(feature).alias(f"avg_{feature}") for feature in FEATURES),
        *(F.max(feature).alias(feature) for feature in FEATURES),
    )
    global_window = Window.partitionBy()
    normalized_columns = {
        f"{feature}_norm": percent(
            F.col(f"avg_{feature}"), F.max(feature).over(global_window)
        )
        for feature in FEATURES
    }
    normalized_columns["recency_norm"] = 100 - normalized_columns["recency_norm"]
    return segments.withColumns(normalized_columns).drop(*FEATURES)


def segment_pareto(segmented: DataFrame) -> DataFrame:
    """Rank segments by descending revenue share and flag those needed to exceed 80% of revenue."""
    # Decimals sum exactly, so a cumulative share of exactly 80 is distinguished from one above 80.
    revenue_pct = share_of_total(F.col("revenue")).cast("decimal(5, 2)")
    shares = _totals(segmented, "cluster_name").select(
        "cluster_name",
        revenue_pct.alias("share"),
        share_of_total(F.col("customer_count")).alias("customer_pct"),
    )
    order_by = [F.desc("share"), F.asc("cluster_name")]
    cumulative_share = running_total(F.col("share"), order_by)
    return shares.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"),
        "cluster_name",
        F.col("share").cast("double").alias("revenue_pct"),
        "customer_pct",
        cumulative_share.cast("double").alias("cumulative_revenue_pct"),
        running_total(F.col("customer_pct"), order_by).alias("cumulative_customer_pct"),
        (cumulative_share - F.col("share") <= PARETO_PERCENT).alias("in_top_80"),
    )


def cluster_scores(customers: DataFrame) -> ClusterScores:
    """Return the clustering quality scores for clustered customers, under model id 0."""
    return ClusterScores(customers.withColumn("model", F.lit(0)), SCALED_FEATURES)


def segmentation_overview(customers: DataFrame) -> DataFrame:
    """Return a single-row summary of the segmentation.

    Includes the analysis date, customer count, revenue, cluster count and exact quality scores.
    """
    scores = cluster_scores(customers)
    metrics = {
        "inertia": scores.inertia(),
        "davies_bouldin": scores.davies_bouldin(),
        "silhouette_squared": scores.squared_silhouette(),
    }
    return customers.agg(
        F.max("analysis_date").alias("analysis_date"),
        F.count("*").alias("customer_count"),
        F.sum("monetary").alias("total_revenue"),
        F.lit(len(scores.clusters.get(0, []))).alias("segment_count"),
        *(
            F.lit(by_model.get(0)).cast("double").alias(name)
            for name, by_model in metrics.items()
        ),
    )


def _totals(customers: DataFrame, group_key: str) -> DataFrame:
    return customers.groupBy(group_key).agg(
        F.count("*").alias("customer_count"),
        F.sum("monetary").alias("revenue"),
        *(F.round(F.avg(feature), 2).alias(f"{feature}_mean") for feature in FEATURES),
    )


def _compute_feature_medians(customers: DataFrame, group_key: str) -> DataFrame:
    medians = compute_exact_quantiles(customers, FEATURES, {"median": 0.5}, [group_key])
    rounded = F.round("median", 2)
    return medians.groupBy(group_key).agg(
        *(
            F.max(F.when(F.col("column_name") == feature, rounded)).alias(
                f"{feature}_median"
            )
            for feature in FEATURES
        )
    )
