"""Batched k-means over multiple initializations and values of k.

MLlib fits one model at a time and does not accept initial centroids, so ten initializations for
each of nine values of k would take thousands of passes over the data. Here all models share one
aggregation: each pass labels every point under every model and collects only per-cluster
aggregates. Points must be scaled and contain no nulls.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from voltlake.runtime import cached, truncate_plan

SEED = 42
NUM_INITS = 10
MAX_ITERATIONS = 300
# A model has converged when the sum of its squared centroid shifts is at most this value.
TOLERANCE = 1e-4

# Number of candidate centroids sampled at each greedy k-means++ step.
NUM_CANDIDATES = 3
MAX_SINGLE_TASK_POINTS = 50_000


@dataclass(frozen=True)
class Clustering:
    """Centroids with each cluster's size, mean and inertia (sum of squared distances).

    The mean of an empty cluster defaults to its centroid.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray
    iterations: int = 0

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all points to their centroids."""
        return float(self.inertias.sum())


def assign_clusters(
    points: DataFrame,
    columns: Sequence[str],
    models: Sequence[ArrayLike],
    room: int = 1,
) -> DataFrame:
    """Return one row per point and model, adding ``model``, ``cluster`` and ``squared_distance``.

    Model and cluster IDs are zero-based, and ties go to the lowest cluster ID. No shuffle is
    needed. ``room`` is the minimum number of centroid slots; passes with the same number of slots
    reuse the same generated code.
    """
    slots = range(max(room, *map(len, models)))
    axes = range(len(columns))
    # Pass the centroids as data rather than code so that every pass reuses the compiled plan.
    entries = [
        {"model": model}
        | {f"_c{slot}_{axis}": x for (slot, axis), x in np.ndenumerate(centroids)}
        for model, centroids in enumerate(
            np.asarray(centroids, float) for centroids in models
        )
    ]
    fields = ", ".join(f"_c{slot}_{axis}: double" for slot in slots for axis in axes)
    distance_cols = [f"_d{slot}" for slot in slots]

    def build_distance_sql(slot: int) -> str:
        diffs = (f"(`{name}` - _c{slot}_{axis})" for axis, name in enumerate(columns))
        return (
            " + ".join(f"{diff} * {diff}" for diff in diffs)
            + f" AS {distance_cols[slot]}"
        )

    argmin_cases = " ".join(f"WHEN {distance_cols[slot]} THEN {slot}" for slot in slots)
    base_cols = [*(f"`{name}`" for name in points.columns), "model"]
    # Each fit builds this plan dozens of times, which is much faster with SQL strings than Columns.
    centroids_sql = (
        f"from_json('{json.dumps(entries)}', 'array<struct<model: int, {fields}>>')"
    )
    return (
        points.selectExpr("*", f"inline({centroids_sql})")
        .selectExpr(*base_cols, *map(build_distance_sql, slots))
        .selectExpr("*", f"least({', '.join(distance_cols)}, NULL) AS _least")
        .selectExpr(
            *base_cols,
            f"CASE _least {argmin_cases} END cluster",
            "_least squared_distance",
        )
    )


def assign(
    points: DataFrame, columns: Sequence[str], centroids: ArrayLike
) -> DataFrame:
    """Add each point's nearest ``cluster`` and the ``distance`` to its centroid."""
    nearest = F.struct("cluster", F.sqrt("squared_distance").alias("distance"))
    # The generator stops Catalyst from inlining the cluster expression into downstream filters,
    # which would duplicate every distance and make the generated code too large to compile.
    labelled_df = assign_clusters(points, columns, [centroids])
    return labelled_df.select(*points.columns, F.inline(F.array(nearest)))


def measure(
    points: DataFrame,
    columns: Sequence[str],
    models: Sequence[ArrayLike],
    iterations: int = 0,
) -> list[Clustering]:
    """Compute cluster statistics for each set of centroids in a single pass over all points."""
    clusterings = [
        Clustering(
            centroids=np.array(centroids, float),
            sizes=np.zeros(len(centroids), np.int64),
            means=np.array(centroids, float),
            inertias=np.zeros(len(centroids)),
            iterations=iterations,
        )
        for centroids in models
    ]
    means_sql = ", ".join(f"avg(`{name}`)" for name in columns)
    agg_expr = F.expr(f"struct(count(*), sum(squared_distance), {means_sql})")
    by_cluster = assign_clusters(points, columns, models).groupBy("model", "cluster")
    for model, cluster, (size, inertia, *mean) in by_cluster.agg(agg_expr).collect():
        stats = clusterings[model]
        stats.sizes[cluster], stats.inertias[cluster], stats.means[cluster] = (
            size,
            inertia,
            mean,
        )
    return clusterings


def refine(
    points: DataFrame,
    columns: Sequence[str],
    initial_clusterings: Sequence[Clustering],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[Clustering]:
    """Run Lloyd's algorithm, moving each centroid to its cluster mean until convergence.

    Centroids of empty clusters are left unchanged. Converged models are skipped in later passes.
    """
    current = list(initial_clusterings)
    active = list(range(len(current)))
    for iteration in range(1, max_iterations + 1):
        if not active:
            break
        shifts = {
            i: np.square(current[i].means - current[i].centroids).sum() for i in active
        }
        updated = measure(
            points, columns, [current[i].means for i in active], iteration
        )
        for i, clustering in zip(active, updated):
            current[i] = clustering
        active = [i for i in active if shifts[i] > tolerance]
    return current


@contextmanager
def kept_points(points: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Cache the points for reuse, coalescing small inputs to one partition to avoid shuffles."""
    is_cached = points.is_cached and points.columns == list(columns)
    with cached(
        points if is_cached else truncate_plan(points.select(*columns))
    ) as cached_df:
        yield (
            cached_df.coalesce(1)
            if cached_df.count() <= MAX_SINGLE_TASK_POINTS
            else cached_df
        )


def warm_start(
    points: DataFrame, columns: Sequence[str], centroids: ArrayLike
) -> Clustering:
    """Refit on the current points from saved centroids, so that cluster IDs stay stable."""
    with kept_points(points, columns) as cached_df:
        return refine(cached_df, columns, measure(cached_df, columns, [centroids]))[0]


def fit(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Iterable[int],
    seed: int = SEED,
    num_inits: int = NUM_INITS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Fit k-means for each k, keeping the lowest-inertia result of ``num_inits`` seeded runs.

    Every run is initialized and refined on the full dataset. No cluster is empty. If there are
    fewer than k distinct points, each becomes its own cluster. Empty input returns an empty
    dict.
    """
    k_values = list(k_values)
    with kept_points(points, columns) as cached_df:
        inits = init_centroids(cached_df, columns, max(k_values), num_inits, seed)
        if not inits[0]:
            return {}
        initial = measure(
            cached_df, columns, [sorted(init[:k]) for k in k_values for init in inits]
        )
        refined = refine(cached_df, columns, initial, max_iterations)
        # Round so that the first run is chosen when inertias differ only by summation order.
        best = [
            min(
                refined[i : i + num_inits],
                key=lambda result: float(f"{result.inertia:.10g}"),
            )
            for i in range(0, len(refined), num_inits)
        ]
        return {
            k: relocate_empty_clusters(cached_df, columns, clustering, max_iterations)
            for k, clustering in zip(k_values, best)
        }


def init_centroids(
    points: DataFrame, columns: Sequence[str], k: int, num_inits: int, seed: int
) -> list[list[tuple[float, ...]]]:
    """Select up to ``k`` distinct centroids per run by greedy k-means++ (Arthur and Vassilvitskii).

    A prefix of a run's centroids can initialize any smaller k. Each pass adds one centroid to every
    run: it computes the inertia resulting from each candidate and samples the candidates for the
    next step, with probability proportional to their squared distances.
    """

    def sample_candidates(df: DataFrame, weight_sql: str, step: int) -> list[Row]:
        """Return each model's ID, total weight and weighted sample of candidate points."""
        draws = range(NUM_CANDIDATES if step else 1)
        axes = [f"`{name}`" for name in columns]

        def build_sample_key_sql(draw: int) -> str:
            hash_sql = f"xxhash64('{seed} {step} {draw}', model, {', '.join(axes)})"
            uniform_sql = f"(shiftrightunsigned({hash_sql}, 11) + 1) / pow(2, 53)"
            return f"try_divide(-ln({uniform_sql}), _odds) AS _wait{draw}"

        # Weighted sampling: each key is exponentially distributed with the point's weight as its
        # rate, so the minimum key selects a point with probability proportional to its weight.
        def build_sample_sql(draw: int) -> str:
            return (
                f"array({', '.join(f'min_by({axis}, _wait{draw})' for axis in axes)})"
            )

        # Project the keys first; inside the aggregates they would be recomputed for every axis.
        return (
            df.selectExpr("model", *axes, f"{weight_sql} AS _odds")
            .selectExpr("*", *map(build_sample_key_sql, draws))
            .groupBy("model")
            .agg(
                F.expr("float(sum(_odds))"),
                F.expr(f"array({', '.join(map(build_sample_sql, draws))})"),
            )
            .collect()
        )

    with cached(
        points.groupBy(*columns).agg(F.count("*").alias("copies"))
    ) as distinct_df:
        runs_df = distinct_df.withColumn(
            "model", F.explode(F.sequence(F.lit(0), F.lit(num_inits - 1)))
        )
        run_candidates = {
            model: candidates
            for model, _, candidates in sample_candidates(runs_df, "copies", 0)
        }
        centroids = [[] for _ in range(num_inits)]
        # No candidates remain once every distinct point has been selected.
        while (
            run_candidates
            and None not in run_candidates[0][0]
            and len(centroids[0]) < k
        ):
            trials = [
                (run, tuple(point))
                for run in range(num_inits)
                for point in run_candidates[run]
            ]
            trial_centroids = [[*centroids[run], point] for run, point in trials]
            labelled_df = assign_clusters(distinct_df, columns, trial_centroids, room=k)
            results = sample_candidates(
                labelled_df, "copies * squared_distance", len(centroids[0]) + 1
            )
            run_candidates = {}
            for model, _, candidates in sorted(
                results, key=lambda row: (row[1], row[0])
            ):
                run, point = trials[model]
                if run not in run_candidates:
                    centroids[run].append(point)
                    run_candidates[run] = candidates
    return centroids


def relocate_empty_clusters(
    points: DataFrame,
    columns: Sequence[str],
    clustering: Clustering,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Reinitialize each empty cluster at the point farthest from any centroid, then refit."""
    for _ in clustering.centroids:
        if clustering.sizes.all():
            break
        labelled_df = assign_clusters(points, columns, [clustering.centroids])
        farthest = (
            labelled_df.orderBy(F.desc("squared_distance"), *columns)
            .select(*columns)
            .first()
        )
        centroids = clustering.centroids.copy()
        centroids[clustering.sizes.argmin()] = farthest
        initial = measure(points, columns, [centroids])
        (clustering,) = refine(points, columns, initial, max_iterations)
    return clustering
