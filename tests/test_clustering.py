"""Tests for k-means, clustering metrics and segmentation on inputs with known results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.clustering import kmeans
from voltlake.clustering.grid import aggregate_grid_cells
from voltlake.clustering.scaling import Scaler, scaling_report
from voltlake.clustering.scores import ClusterScores
from voltlake.clustering.sweep import sweep_k
from voltlake.lake import REPORTS
from voltlake.segmentation import segments
from voltlake.segmentation.model import SegmentModel
from voltlake.segmentation.rfm import FEATURES, rfm_features, rfm_features_by_id

XY = ["x", "y"]


def make_points_df(spark, points):
    return make_df(spark, "x double, y double", *map(tuple, points))


def make_cluster_scores(spark, points, labels):
    rows = [(0, label, *point) for label, point in zip(labels, points)]
    return ClusterScores(
        make_df(spark, "model int, cluster int, x double, y double", *rows), XY
    )


def test_scaler_uses_population_stddev(spark):
    df = make_df(
        spark, "x int, flat double", *((x, 0.1) for x in (1, 1, 5, 5))
    ).repartition(8)
    scaled_df = Scaler.fit(df, ["x", "flat"]).transform(df)
    assert_rows_equal(
        scaled_df["x_scaled", "flat_scaled"].distinct(), [(-1.0, 0.0), (1.0, 0.0)]
    )
    sample_stddev = (4 / 3) ** 0.5
    assert_rows_equal(
        scaling_report(scaled_df, ["x"]),
        [("x", 3.0, 2 * sample_stddev, 0.0, sample_stddev)],
    )


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    assigned_df = kmeans.assign(
        make_points_df(spark, [(0.0, 0.0)]), XY, [(9, 9), (3, 4), (-3, -4)]
    )
    assert collect_tuples(assigned_df) == [(0.0, 0.0, 1, 5.0)]


def test_fit_recovers_well_separated_imbalanced_clusters(spark):
    rng = np.random.default_rng(3)
    blobs = {(-2, 0): 2_000, (1, 2): 300, (40, -30): 3}
    points = np.vstack(
        [rng.normal(centre, 0.1, (size, 2)) for centre, size in blobs.items()]
    )
    model = kmeans.fit(make_points_df(spark, points), XY, [3])[3]
    assert model.sizes.tolist() == list(blobs.values())
    assert model.centroids == pytest.approx(np.array(list(blobs)), abs=0.2)


def test_nearby_distinct_points_get_separate_clusters(spark):
    points_df = make_points_df(
        spark, [(0.0, 0.0), (0.0, 0.0), (0.001, 0.0), (0.002, 0.0), (2.0, 2.0)]
    )
    assert sorted(kmeans.fit(points_df, XY, [5])[5].sizes) == [1, 1, 1, 2]
    assert collect_tuples(sweep_k(points_df, XY).select("k")) == [(2,), (3,)]


def test_warm_start_keeps_empty_cluster_until_relocated(spark):
    points_df = make_points_df(spark, [(0.0, 0.0), (1.0, 0.0), (8.0, 0.0)])
    model = kmeans.warm_start(points_df, XY, [(0, 0), (99, 99)])
    assert model.centroids.tolist() == [[3, 0], [99, 99]]
    assert kmeans.relocate_empty_clusters(points_df, XY, model).centroids.tolist() == [
        [0.5, 0],
        [8, 0],
    ]


def test_fit_selects_initialization_with_lowest_final_inertia(spark):
    points = np.random.default_rng(6).uniform(0, 30, (400, 2))
    inits = kmeans.init_centroids(
        make_points_df(spark, points), XY, 6, kmeans.NUM_INITS, kmeans.SEED
    )
    initial_inertias = [brute_force.inertia(points, init) for init in inits]
    final_inertias = [
        brute_force.inertia(points, brute_force.fit_lloyd_kmeans(points, init)[0])
        for init in inits
    ]
    assert min(final_inertias) < 0.999 * min(
        final_inertias[0], final_inertias[np.argmin(initial_inertias)]
    )
    assert kmeans.fit(make_points_df(spark, points), XY, [6])[
        6
    ].inertia == pytest.approx(min(final_inertias))


def test_kept_points_truncates_lineage(spark):
    points_df = make_points_df(spark, [(0.0, 1.0), (2.0, 3.0)]).join(
        make_df(spark, "x double", (2.0,)), "x"
    )
    with kmeans.kept_points(points_df, XY) as persisted_df:
        assert "Join" not in persisted_df._jdf.queryExecution().toString()
        assert collect_tuples(persisted_df) == [(2.0, 3.0)]
    assert collect_tuples(persisted_df.select(XY)) == [(2.0, 3.0)]


def test_grid_aggregation_is_compact_and_preserves_point_count(spark):
    points_df = make_points_df(spark, np.random.default_rng(4).normal(size=(3_000, 2)))
    cells = aggregate_grid_cells(points_df, XY, [F.col("x"), F.col("y")], 3).collect()
    assert len(cells) <= 200
    assert sum(cell.size for cell in cells) == 3_000


def test_scores_match_known_values_for_two_clusters(spark):
    scores = make_cluster_scores(
        spark, [(0.0, 0.0), (1.0, 0.0), (4.0, 0.0), (6.0, 0.0)], [0, 0, 3, 3]
    )
    assert scores.inertia() == pytest.approx({0: 2.5})
    assert scores.davies_bouldin() == pytest.approx({0: 1.5 / 4.5})
    assert scores.silhouette() == pytest.approx({0: 0.653734}, abs=1e-6)
    assert scores.squared_silhouette() == pytest.approx({0: 0.862892}, abs=1e-6)


def test_single_cluster_has_no_silhouette_or_davies_bouldin_score(spark):
    scores = make_cluster_scores(spark, [(0.0, 0.0), (1.0, 0.0)], [2, 2])
    assert (
        scores.silhouette()
        == scores.squared_silhouette()
        == scores.davies_bouldin()
        == {}
    )


def test_silhouette_handles_heavy_tails_duplicates_and_singletons(spark):
    rng = np.random.default_rng(5)
    clusters = [
        rng.standard_cauchy((800, 2)),
        rng.normal((3, 0), (2, 0.01), (600, 2)),
        np.vstack([np.ones((700, 2)), [(1, 500)]]),
        np.array([(9.0, 9.0)]),
    ]
    points = np.vstack(clusters)
    labels = np.repeat(range(4), list(map(len, clusters)))
    scores = make_cluster_scores(spark, points, labels)
    expected_euclidean, expected_squared = (
        brute_force.silhouette(points, labels, power) for power in (1, 2)
    )
    assert scores.silhouette()[0] == pytest.approx(expected_euclidean, abs=0.01)
    assert scores.squared_silhouette()[0] == pytest.approx(expected_squared)


def test_customers_with_same_name_share_recency_unless_keyed_by_id(spark):
    customers_df = make_df(
        spark, "id int, first_name string, email string", (1, "A", ""), (2, "A", "")
    )
    schema = "id int, customer_id int, sale_date date, sale_price double"
    sales_df = make_df(
        spark, schema, (1, 1, date(2024, 1, 1), 5.0), (2, 2, date(2024, 1, 8), 5.0)
    )

    def get_recencies(feature_fn, *analysis_date):
        return dict(
            collect_tuples(
                feature_fn(customers_df, sales_df, *analysis_date)[
                    "customer_id", "recency"
                ]
            )
        )

    assert get_recencies(rfm_features) == {1: 0, 2: 0}
    assert get_recencies(rfm_features, date(2024, 1, 10)) == {1: 2, 2: 2}
    assert get_recencies(rfm_features_by_id, date(2024, 1, 10)) == {1: 9, 2: 2}


def test_model_save_load_round_trip(lake):
    scaler = Scaler(
        dict(zip(FEATURES, [1.0, 2.0, 3.0])), dict(zip(FEATURES, [4.0, 0.0, 6.0]))
    )
    model = SegmentModel(scaler, [(0.1, 0.2, 0.3), (-1.0, -2.0, -3.0)])
    model.save(lake.table(REPORTS, "model"))
    assert SegmentModel.load(lake.table(REPORTS, "model")) == model


def test_clusters_beyond_fifth_share_lowest_priority_segment(spark):
    schema = "cluster int, recency int, frequency int, monetary double"
    customers_df = make_df(spark, schema, *((i, 9 - i, i, float(i)) for i in range(6)))
    segments_df = segments.assign_segment_names(customers_df).orderBy("cluster")
    assert [row.segment_priority for row in segments_df.collect()] == [5, 5, 4, 3, 2, 1]


def test_pareto_includes_next_segment_at_exactly_80_percent(spark):
    schema = "cluster_name string, recency int, frequency int, monetary double"
    revenues = {"a": 50.1, "b": 29.9, "c": 15.0, "d": 5.0}
    customers_df = make_df(
        spark, schema, *((name, 1, 1, revenue) for name, revenue in revenues.items())
    )
    pareto_df = segments.segment_pareto(customers_df).orderBy("position")
    assert [row.in_top_80 for row in pareto_df.collect()] == [True, True, True, False]
