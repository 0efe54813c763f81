"""Customer segmentation queries and reports over a directory of raw tables.

Reports describe the current segmentation: the scaler is refit on the latest features and customers
are assigned to the current centroids. Output goes to the lake at ``lake_root``, or to a scratch
lake if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.clustering import kmeans
from voltlake.clustering.scaling import Scaler, scaling_report
from voltlake.clustering.sweep import sweep_k
from voltlake.datasets import Datasets
from voltlake.lake import REPORTS, Lake
from voltlake.operators import stats
from voltlake.runtime import materialize, create_small_dataframe
from voltlake.segmentation import rfm, segments
from voltlake.segmentation.model import (
    CURRENT_CENTROIDS,
    Centroids,
    SegmentModel,
    fit_segments,
)
from voltlake.segmentation.rfm import FEATURES, SCALED_FEATURES

CLUSTER_SCHEMA = (
    "cluster int, recency_scaled double, frequency_scaled double, monetary_scaled double, "
    "customer_count bigint, inertia double, rounds int"
)


def _load_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = Datasets(spark, data_dir).silver
    return rfm.rfm_features(silver["customers"], silver["sales"])


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _load_rfm_features(spark, data_dir)
    return Scaler.fit(features, FEATURES).transform(features)


def _load_clustered_customers(
    spark: SparkSession, data_dir: str, centroids: Centroids = CURRENT_CENTROIDS
) -> DataFrame:
    features = materialize(_load_rfm_features(spark, data_dir))
    return SegmentModel(Scaler.fit(features, FEATURES), centroids).assign(features)


def _load_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.assign_segment_names(_load_clustered_customers(spark, data_dir))


def _clustering_to_dataframe(
    spark: SparkSession, clustering: kmeans.Clustering | None
) -> DataFrame:
    rows = [
        {
            "cluster": cluster_id,
            **dict(zip(SCALED_FEATURES, centroid)),
            "customer_count": clustering.sizes[cluster_id],
            "inertia": clustering.inertias[cluster_id],
            "rounds": clustering.iterations,
        }
        for cluster_id, centroid in enumerate(
            clustering.centroids if clustering else []
        )
    ]
    return create_small_dataframe(spark, rows, CLUSTER_SCHEMA)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM features for each buyer; customers with the same name share a recency value."""
    return _load_rfm_features(spark, data_dir).drop("analysis_date")


def rfm_features_by_id(
    spark: SparkSession, data_dir: str, analysis_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Return RFM features computed per customer ID, as of ``analysis_date``."""
    silver = Datasets(spark, data_dir).silver
    return rfm.rfm_features_by_id(silver["customers"], silver["sales"], analysis_date)


def rfm_standardized(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return the raw and standardized features, and write a scaling report table."""
    scaled_df = _scaled(spark, data_dir).drop("analysis_date")
    report = scaling_report(scaled_df, FEATURES)
    Lake.at(spark, lake_root).table(REPORTS, "rfm_scaling").replace(report)
    return scaled_df


def rfm_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean and sample standard deviation before and after scaling."""
    report = scaling_report(_scaled(spark, data_dir), FEATURES)
    return report.withColumnRenamed("column_name", "feature")


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for each feature."""
    summary = stats.describe(materialize(_load_rfm_features(spark, data_dir)), FEATURES)
    return summary.withColumnRenamed("column_name", "feature")


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each feature with 50 equal-width bins."""
    histograms = stats.compute_histograms(
        materialize(_load_rfm_features(spark, data_dir)), FEATURES
    )
    return histograms.withColumnsRenamed(
        {"column_name": "feature", "count": "customer_count"}
    )


def rfm_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations between features."""
    correlations = stats.compute_correlations(
        _load_rfm_features(spark, data_dir), FEATURES
    )
    return correlations.toDF("feature_a", "feature_b", "correlation")


def kmeans_centroids(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Fit five clusters, save the centroids and scaler, and return a summary of each cluster."""
    model, clustering = fit_segments(_load_rfm_features(spark, data_dir))
    model.save(Lake.at(spark, lake_root).table(REPORTS, "segment_model"))
    return _clustering_to_dataframe(spark, clustering).drop("rounds")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia, silhouette score and Davies-Bouldin index for k from 2 to 10."""
    return sweep_k(_scaled(spark, data_dir), SCALED_FEATURES)


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, centroids: Centroids = CURRENT_CENTROIDS
) -> DataFrame:
    """Warm-start k-means on the latest data; return the final centroids and iteration count."""
    clustering = kmeans.warm_start(_scaled(spark, data_dir), SCALED_FEATURES, centroids)
    return _clustering_to_dataframe(spark, clustering).drop("inertia")


def assign_clusters(
    spark: SparkSession, data_dir: str, centroids: Centroids = CURRENT_CENTROIDS
) -> DataFrame:
    """Return each buyer's nearest cluster and the distance to its centroid."""
    customers = _load_clustered_customers(spark, data_dir, centroids)
    return customers.select("customer_id", *FEATURES, "cluster", "distance")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, typical feature values and derived segment name."""
    return segments.cluster_profile(_load_clustered_customers(spark, data_dir))


def segment_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Return each named segment's size, features and revenue share, and export them as CSV."""
    summary = materialize(
        segments.segment_summary(_load_segmented_customers(spark, data_dir))
    )
    segments.export_summary(
        summary, Lake.at(spark, lake_root).path(REPORTS, "segment_summary")
    )
    return summary


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's feature means, both raw and normalized to a 0-100 scale."""
    return segments.segment_comparison(_load_segmented_customers(spark, data_dir))


def segment_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by revenue and flag those that make up the first 80% of cumulative revenue."""
    return segments.segment_pareto(_load_segmented_customers(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each feature within each segment."""
    box_stats = stats.compute_boxplot_stats(
        _load_segmented_customers(spark, data_dir), "cluster_name", FEATURES
    )
    return box_stats.withColumnRenamed("column_name", "feature")


def segmentation_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row segmentation summary with exact clustering quality metrics."""
    return segments.segmentation_overview(_load_clustered_customers(spark, data_dir))


def silhouette_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Euclidean silhouette score over all customers without pairwise distances."""
    customers = _load_clustered_customers(spark, data_dir)
    scores = segments.cluster_scores(customers)
    return customers.agg(
        F.count("*").alias("customer_count"),
        F.lit(len(scores.clusters.get(0, []))).alias("cluster_count"),
        F.lit(scores.silhouette().get(0)).cast("double").alias("silhouette"),
    )
