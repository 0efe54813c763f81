"""Cluster evaluation metrics that avoid computing pairwise distances between points."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from voltlake.clustering.grid import aggregate_grid_cells
from voltlake.functions.literals import constant

CLUSTER_KEYS = ("model", "cluster")

# Grid resolutions, in cells per mean cluster radius. The summary grid approximates each cluster in
# distance calculations; the pooling grid groups points close enough to share one score. The
# approximation error depends only on these values, so they do not vary with dataset size.
SUMMARY_RESOLUTION = 3
POOLING_RESOLUTION = 8
POINTS_PER_BLOCK = 64


class ClusterScores:
    """Evaluation metrics for points labelled with zero-based ``model`` and ``cluster`` IDs.

    All models are scored in the same passes, using cluster means computed from the data. Results
    are keyed by model. Metrics that compare clusters omit models with fewer than two clusters.
    """

    def __init__(self, labelled_df: DataFrame, columns: Sequence[str]):
        self._points = labelled_df.select(*CLUSTER_KEYS, *columns)
        self._columns = columns
        moments_df = self._points.groupBy(*CLUSTER_KEYS).agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, columns)).alias("mean"),
            sum(map(F.var_pop, columns)).alias("variance"),
        )
        self.clusters = _group_by_model(moments_df.collect())
        self._comparable = [
            model for model, clusters in self.clusters.items() if len(clusters) > 1
        ]

    def inertia(self) -> dict[int, float]:
        """Return the sum of squared distances from the points to their cluster means."""
        return {
            model: sum(cluster.size * cluster.variance for cluster in clusters)
            for model, clusters in self.clusters.items()
        }

    def davies_bouldin(self) -> dict[int, float]:
        """Compute the exact Davies-Bouldin index (Davies and Bouldin, 1979). Lower is better."""
        scores = {}
        for model in self._comparable:
            means = np.array([cluster.mean for cluster in self.clusters[model]])
            radii = np.array([cluster.radius for cluster in self._radii[model]])
            distances = np.linalg.norm(means[:, None] - means, axis=2)
            similarities = (radii[:, None] + radii) / np.where(
                distances > 0, distances, np.inf
            )
            scores[model] = float(similarities.max(axis=1).mean())
        return scores

    def squared_silhouette(self) -> dict[int, float]:
        """Compute the exact mean silhouette (Rousseeuw, 1987) using squared Euclidean distance.

        A point's mean squared distance to a cluster is its squared distance to that cluster's
        mean plus the cluster's variance.
        """
        if not self._comparable:
            return {}

        def mean_sq_distance(cluster: Column) -> Column:
            return self._squared_distance(cluster) + self._moments(cluster)["variance"]

        label = F.col("cluster")
        size = self._moments(label)["size"]
        cluster_ids = {
            row.cluster for clusters in self.clusters.values() for row in clusters
        }
        distances_df = self._points.select(
            "model",
            F.try_divide(mean_sq_distance(label) * size, size - 1).alias("a"),
            F.least(
                *(F.when(label != n, mean_sq_distance(F.lit(n))) for n in cluster_ids)
            ).alias("b"),
        )
        score = F.coalesce(
            F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)
        )
        mean_scores = dict(distances_df.groupBy("model").agg(F.avg(score)).collect())
        return {model: mean_scores[model] for model in self._comparable}

    def silhouette(self) -> dict[int, float]:
        """Approximate the mean silhouette using Euclidean distance, to within about 0.005.

        Every point is scored against a grid summary of each cluster instead of its individual
        points. The mean distance to a cell's points is approximated by their RMS distance.
        """
        if not self._comparable:
            return {}
        points = self._points.where(F.col("model").isin(self._comparable))
        radius = _lookup_cluster_stats(self._radii, "radius: double", F.col("cluster"))[
            "radius"
        ]
        axes = [
            F.coalesce(F.try_divide(offset, radius), F.lit(0.0))
            for offset in self._offsets(F.col("cluster"))
        ]
        summary_df = aggregate_grid_cells(
            points, self._columns, axes, SUMMARY_RESOLUTION, CLUSTER_KEYS
        )
        pooled_df = aggregate_grid_cells(
            points, self._columns, axes, POOLING_RESOLUTION, CLUSTER_KEYS
        )
        scored_df = _compute_silhouettes(
            pooled_df, _group_by_model(summary_df.collect())
        )
        weighted_mean = F.sum(F.col("silhouette") * F.col("size")) / F.sum("size")
        # Round so that the result does not depend on Spark's summation order.
        return dict(scored_df.groupBy("model").agg(F.round(weighted_mean, 8)).collect())

    @cached_property
    def _radii(self) -> dict[int, list[Row]]:
        """The radius of each cluster: the average distance from its points to its mean."""
        radius = F.avg(F.sqrt(self._squared_distance(F.col("cluster")))).alias("radius")
        return _group_by_model(
            self._points.groupBy(*CLUSTER_KEYS).agg(radius).collect()
        )

    def _moments(self, cluster: Column) -> Column:
        fields = "size: bigint, mean: array<double>, variance: double"
        return _lookup_cluster_stats(self.clusters, fields, cluster)

    def _offsets(self, cluster: Column) -> list[Column]:
        mean = self._moments(cluster)["mean"]
        return [
            F.col(name) - F.get(mean, axis) for axis, name in enumerate(self._columns)
        ]

    def _squared_distance(self, cluster: Column) -> Column:
        return sum(offset * offset for offset in self._offsets(cluster))


def _group_by_model(rows: list[Row]) -> dict[int, list[Row]]:
    return {
        model: list(group)
        for model, group in groupby(sorted(rows), attrgetter("model"))
    }


def _lookup_cluster_stats(
    stats: dict[int, list[Row]], fields: str, cluster: Column
) -> Column:
    """Return a struct of statistics for ``cluster`` in the row's model, or null if it is empty."""
    table = []
    for model in range(max(stats) + 1):
        by_cluster = {row.cluster: row.asDict() for row in stats.get(model, [])}
        table.append(
            [by_cluster.get(i) for i in range(max(by_cluster, default=-1) + 1)]
        )
    return F.get(
        F.get(constant(table, f"array<array<struct<{fields}>>>"), "model"), cluster
    )


def _compute_silhouettes(
    pooled_df: DataFrame, summaries: dict[int, list[Row]]
) -> DataFrame:
    """Return the ``silhouette`` and ``size`` of each cell in the pooling grid."""
    grids = {}
    for model, cells in summaries.items():
        means = np.array([cell.mean for cell in cells])
        sq_norms = np.square(means).sum(axis=1) + [cell.variance for cell in cells]
        cluster_ids, cluster_idx = np.unique(
            [cell.cluster for cell in cells], return_inverse=True
        )
        weights = np.zeros((len(cells), len(cluster_ids)))
        weights[np.arange(len(cells)), cluster_idx] = [cell.size for cell in cells]
        grids[model] = (-2 * means.T, sq_norms, cluster_ids, weights)

    # Both functions are nested so that executors do not need this package installed.
    def score_cells(model: int, pdf: pd.DataFrame) -> np.ndarray:
        cross_terms, cell_sq_norms, cluster_ids, weights = grids[model]
        points = np.stack(pdf["mean"])
        sq_norms = np.square(points).sum(axis=1) + pdf["variance"].to_numpy()
        distance_sums = np.empty((len(points), len(cluster_ids)))
        for start in range(0, len(points), POINTS_PER_BLOCK):
            block = slice(start, start + POINTS_PER_BLOCK)
            sq_dists = (
                points[block] @ cross_terms + cell_sq_norms + sq_norms[block, None]
            )
            distance_sums[block] = (
                np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists) @ weights
            )
        sizes = weights.sum(axis=0)
        is_own_cluster = pdf["cluster"].to_numpy()[:, None] == cluster_ids
        num_peers = is_own_cluster @ sizes - 1
        a = distance_sums[is_own_cluster] / np.maximum(num_peers, 1)
        b = np.where(is_own_cluster, np.inf, distance_sums / sizes).min(axis=1)
        denom = np.maximum(a, b)
        return np.divide(
            b - a, denom, out=np.zeros(len(a)), where=(num_peers > 0) & (denom > 0)
        )

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, pdf in batch.groupby("model"):
                yield pdf[["model", "size"]].assign(silhouette=score_cells(model, pdf))

    return pooled_df.mapInPandas(
        score_batches, "model int, size bigint, silhouette double"
    )
