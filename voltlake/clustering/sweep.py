"""Parameter sweep over the number of clusters, k."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltlake.clustering import kmeans
from voltlake.clustering.scores import ClusterScores
from voltlake.runtime import cached, truncate_plan, create_small_dataframe

SWEEP_SCHEMA = (
    "k int, centroids array<array<double>>, inertia double, silhouette double, "
    "davies_bouldin double, best_silhouette boolean, best_davies_bouldin boolean"
)


def sweep_k(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int] = range(2, 11),
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Fit and score each k that is at least 2 and less than the number of distinct points.

    Flags the k with the highest silhouette and the k with the lowest Davies-Bouldin index.
    Ties go to the smallest k.
    """
    with cached(truncate_plan(points.select(*columns))) as cached_df:
        distinct_count = cached_df.distinct().limit(max(k_values) + 1).count()
        k_values = sorted(k for k in k_values if 2 <= k < distinct_count)
        if not k_values:
            return create_small_dataframe(points.sparkSession, [], SWEEP_SCHEMA)
        fits = list(kmeans.fit(cached_df, columns, k_values, seed).values())
        labelled_df = kmeans.assign_clusters(
            cached_df, columns, [fit.centroids for fit in fits]
        )
        scores = ClusterScores(labelled_df, columns)
        silhouettes = scores.silhouette()
        davies_bouldin = scores.davies_bouldin()
    rows = [
        {
            "k": k,
            "centroids": fit.centroids.tolist(),
            "inertia": fit.inertia,
            "silhouette": silhouettes[model],
            "davies_bouldin": davies_bouldin[model],
            "best_silhouette": model == max(silhouettes, key=silhouettes.get),
            "best_davies_bouldin": model == min(davies_bouldin, key=davies_bouldin.get),
        }
        for model, (k, fit) in enumerate(zip(k_values, fits))
    ]
    return create_small_dataframe(points.sparkSession, rows, SWEEP_SCHEMA)
