"""Model fits and approximations stay within their error bounds against exact local references."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_rows_equal, read_raw_rows, run_sql, collect_tuples
from voltlake.plans.queries import customer_segments_export
from voltlake.reporting.queries import distinct_counts_approx, session_quantiles_approx
from voltlake.models.sql import ENRICHED_SALES
from voltlake.segmentation import queries
from voltlake.segmentation.model import CURRENT_CENTROIDS
from voltlake.segmentation.rfm import FEATURES, SCALED_FEATURES
from voltlake.segmentation.segments import SEGMENT_NAMES
from voltlake.segmentation.sql import RFM_STANDARDIZED

parametrize_nonempty_datasets = pytest.mark.parametrize("folder", ["sample", "awkward"])


@pytest.fixture
def features(folders, folder):
    return run_sql(folders[folder], RFM_STANDARDIZED)


@pytest.fixture
def points(features):
    return features.select(SCALED_FEATURES).to_pandas().to_numpy()


def get_centroids(result):
    return result.sort_by("cluster").select(SCALED_FEATURES).to_pandas().to_numpy()


@parametrize_nonempty_datasets
@pytest.mark.parametrize("query", [queries.kmeans_centroids])
def test_centroids_converge_with_near_optimal_inertia(points, result):
    centroids = get_centroids(result)
    labels = brute_force.assign_clusters(points, centroids)
    assert sorted(result["cluster"].to_pylist()) == [0, 1, 2, 3, 4]
    for row in result.to_pylist():
        members = points[labels == row["cluster"]]
        centroid = centroids[row["cluster"]]
        assert row["customer_count"] == len(members) > 0
        assert row["inertia"] == pytest.approx(brute_force.inertia(members, [centroid]))
        assert np.linalg.norm(members.mean(axis=0) - centroid) < 0.05
    assert brute_force.inertia(points, centroids) <= 1.05 * brute_force.best_inertia(
        points, 5
    )


@parametrize_nonempty_datasets
@pytest.mark.parametrize("query", [queries.kmeans_sweep])
def test_sweep_scores_every_k(points, result):
    rows = result.sort_by("k").to_pylist()
    assert [(row["k"], len(row["centroids"])) for row in rows] == [
        (k, k) for k in range(2, 11)
    ]
    for row in rows:
        labels = brute_force.assign_clusters(points, row["centroids"])
        assert row["inertia"] == pytest.approx(
            brute_force.inertia(points, row["centroids"])
        )
        assert row["inertia"] <= 1.1 * brute_force.best_inertia(points, row["k"])
        assert row["davies_bouldin"] == pytest.approx(
            brute_force.davies_bouldin(points, labels)
        )
        assert row["silhouette"] == pytest.approx(
            brute_force.silhouette(points, labels), abs=0.01
        )
        assert row["best_silhouette"] == (
            row is max(rows, key=lambda r: r["silhouette"])
        )
        assert row["best_davies_bouldin"] == (
            row is min(rows, key=lambda r: r["davies_bouldin"])
        )


@parametrize_nonempty_datasets
@pytest.mark.parametrize("query", [queries.kmeans_warm_start])
def test_warm_start_matches_lloyds_algorithm(points, result):
    centroids, iterations = brute_force.fit_lloyd_kmeans(points, CURRENT_CENTROIDS)
    cluster_sizes = Counter(brute_force.assign_clusters(points, centroids))
    expected = [
        (i, *centroid, cluster_sizes[i], iterations)
        for i, centroid in enumerate(centroids.tolist())
    ]
    assert_rows_equal(result, expected)


@parametrize_nonempty_datasets
@pytest.mark.parametrize("query", [queries.segmentation_overview])
def test_overview_scores_are_exact(folders, folder, features, points, result):
    labels = brute_force.assign_clusters(points, CURRENT_CENTROIDS)
    clusters = [points[labels == cluster] for cluster in set(labels)]
    expected = (
        len(points),
        sum(features["monetary"].to_pylist()),
        len(clusters),
        sum(
            brute_force.inertia(members, [members.mean(axis=0)]) for members in clusters
        ),
        brute_force.davies_bouldin(points, labels),
        brute_force.silhouette(points, labels, power=2),
    )
    purchases_sql = (
        f"FROM ({ENRICHED_SALES}) WHERE customer_name IS NOT NULL AND sale_price > 0"
    )
    (max_date_row,) = collect_tuples(
        run_sql(folders[folder], f"SELECT max(sale_date) {purchases_sql}")
    )
    assert_rows_equal(result, [(*max_date_row, *expected)])


@parametrize_nonempty_datasets
@pytest.mark.parametrize("query", [queries.silhouette_approx])
def test_approx_silhouette_is_within_tolerance(points, result):
    labels = brute_force.assign_clusters(points, CURRENT_CENTROIDS)
    expected_score = pytest.approx(brute_force.silhouette(points, labels), abs=0.01)
    assert collect_tuples(result) == [(len(points), len(set(labels)), expected_score)]


@parametrize_nonempty_datasets
@pytest.mark.parametrize("query", [customer_segments_export])
def test_exported_segments_are_compact_and_named_by_rank(features, points, result):
    columns = ["customer_id", *FEATURES]
    assert_rows_equal(result.select(columns), collect_tuples(features.select(columns)))

    customers = result.to_pandas()
    unscaled = customers[list(FEATURES)]
    scaled = (unscaled - unscaled.mean()) / unscaled.std(ddof=0)
    centroids = scaled.groupby(customers.cluster).mean().to_numpy()
    assert (
        brute_force.assign_clusters(scaled.to_numpy(), centroids) == customers.cluster
    ).mean() >= 0.99
    inertia = np.square(scaled.to_numpy() - centroids[customers.cluster]).sum()
    assert inertia <= 1.05 * brute_force.best_inertia(points, 5)

    rank_sums = (
        (unscaled.groupby(customers.cluster).mean().round(2) * [1, -1, -1])
        .rank()
        .sum(axis=1)
    )
    ranked_clusters = rank_sums.sort_values(kind="stable").index
    segments = set(
        collect_tuples(result.select(["cluster", "cluster_name", "segment_priority"]))
    )
    assert segments == set(zip(ranked_clusters, SEGMENT_NAMES, range(1, 6)))


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.kmeans_centroids, []),
        (queries.kmeans_sweep, []),
        (
            queries.kmeans_warm_start,
            [(i, *c, 0, 1) for i, c in enumerate(CURRENT_CENTROIDS)],
        ),
        (queries.segmentation_overview, [(None, 0, None, 0, None, None, None)]),
        (queries.silhouette_approx, [(0, 0, None)]),
        (customer_segments_export, []),
    ],
)
def test_clustering_handles_empty_input(result, expected):
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", [session_quantiles_approx])
def test_approx_quartiles_are_within_rank_error_bound(folders, folder, result):
    sessions = read_raw_rows(folders[folder], "charging_sessions")
    assert result.num_rows == 4
    for row in result.to_pandas().itertuples():
        values = pd.Series(
            [session[row.measure] for session in sessions], dtype=float
        ).dropna()
        expected = [
            len(values),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        ]
        actual = [row.value_count, row.mean, row.stddev, row.min, row.max]
        assert actual == pytest.approx(expected, nan_ok=True)
        for quantile, estimate in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values > estimate).sum() <= (1.001 - quantile) * len(values) + 1


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", [distinct_counts_approx])
def test_approx_distinct_counts_are_within_five_percent(folders, folder, result):
    assert result.num_rows == 8
    for table, column, non_null_count, estimate in collect_tuples(result):
        values = [row[column] for row in read_raw_rows(folders[folder], table)]
        assert non_null_count == len(values) - values.count(None)
        assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05)
