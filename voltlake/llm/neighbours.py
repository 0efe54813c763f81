"""Approximate nearest neighbours along shifted Hilbert curves (Liao et al. 2001).

All vectors and queries are range-partitioned by their keys on each curve, which gives each its
exact position there. A query's candidates are the vectors within a window around its position on
any curve. They are scored on the original vectors, in tiles of a bounded number of vectors and
queries, and the best of all tiles are merged. Equal keys are ordered by id, so a vector that is
repeated many times is cut into tiles like any other stretch of a curve. Tiles grow with the windows
as far as memory allows, since a query is sent to every tile that it overlaps.

How wide the windows must be depends on the data: narrow where it has clusters or few true
dimensions, and most of the curve where it is spread evenly over many. The width is therefore
measured, on a bounded sample of the queries, against their true neighbours.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.literals import named_column
from voltlake.llm.batches import binary_array, list_array, list_values
from voltlake.llm.frames import skew_join_groups, with_range_stripes, with_running_total
from voltlake.llm.hilbert import Curves
from voltlake.runtime import materialize, create_small_dataframe

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double, reach bigint"
ROUNDING_TOLERANCE = 1e-12
MIN_TILE_SIZE = 2048
# The most components of a tile's vectors, of its queries, and the most distances held at once.
NUMBERS_AT_ONCE = 2 * 1024**2


@dataclass(frozen=True)
class SearchConfig:
    """How to search.

    ``window`` is the number of vectors on either side of a query. If it is None, it is the least
    that finds ``target_recall`` of the true neighbours of up to ``probe_queries`` of the queries.
    The curves are centred on up to ``fit_rows`` vectors; every vector is indexed. A task holds at
    most ``tile_vectors`` and ``tile_queries`` at a time, which never changes the result.
    """

    curves: int = 4
    window: int | None = None
    target_recall: float = 0.97
    probe_queries: int = 200
    fit_rows: int = 2048
    tile_vectors: int = 32_768
    tile_queries: int = 16_384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance in double precision, ties go to the smaller id, and a query
    never finds its own id. With fewer than ``k`` other vectors it gets them all.

    A row takes no part, on either side, if its id is null, or its vector is null, zero, holds a
    null or non-finite component, or has another length than most vectors. An id that is listed
    more than once counts once, with its smallest vector. If either table is empty, so is the
    result. Other columns are ignored.
    """
    if k < 1 or (search.window is not None and search.window <= k):
        raise ValueError("k must be positive, and the window wider than k")
    points = _points(vectors, False, id_column, vector_column).unionByName(
        _points(queries, True, id_column, vector_column)
    )
    lengths = (
        points.filter(~F.col("is_query"))
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    usual = lengths.orderBy(F.desc("count"), "length").first()
    if usual is None:
        return create_small_dataframe(vectors.sparkSession, [], RESULT_SCHEMA)
    points = points.filter(F.size("vector") == usual.length)
    placed = materialize(_with_curve_positions(points, search))
    window = search.window or max(k + 1, _estimate_window(placed, k, search))
    candidates = _assign_tiles(placed, window, usual.length, search).groupBy(
        "tile", "slice"
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"]
        asked, held = (
            _Points.of(tile.filter(side)) for side in (is_query, pc.invert(is_query))
        )
        return _batch_knn(
            asked, held.take(np.argsort(held.positions.ravel())), k, window
        )

    best = _select_top_k(candidates.applyInArrow(search_tile, CANDIDATE_SCHEMA), k)
    return best.select("query_id", "rank", "vec_id", "score")


def _points(
    rows: DataFrame, is_query: bool, id_column: str, vector_column: str
) -> DataFrame:
    points = rows.select(
        named_column(id_column).cast("bigint").alias("id"),
        F.lit(is_query).alias("is_query"),
        named_column(vector_column).alias("vector"),
    )
    # NaN counts as greater than infinity, and a null component makes the whole test null.
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return points.filter(F.col("id").isNotNull() & is_finite & is_nonzero)


def _with_curve_positions(points: DataFrame, search: SearchConfig) -> DataFrame:
    """Add each point's ``positions``: on each curve, the number of vectors that come before it."""
    draw = F.xxhash64("id", F.lit(search.seed))
    sample = (
        points.filter(~F.col("is_query")).orderBy(draw, "vector").limit(search.fit_rows)
    )
    curves = Curves.fit(
        _to_matrix(sample.toArrow()["vector"]), search.curves, search.seed
    )

    @F.arrow_udf("array<binary>")
    def keys_of(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(vectors))
        each = binary_array(np.arange(0, keys.size + 1, keys.shape[2]), keys.ravel())
        return list_array(np.arange(0, len(each) + 1, keys.shape[1]), each)

    unique = points.groupBy("id", "is_query").agg(F.min("vector").alias("vector"))
    keyed = materialize(
        unique.select(
            "id", "is_query", F.posexplode(keys_of("vector")).alias("curve", "key")
        )
    )
    # A query stands before the vectors with its key, next to the smallest ids, which win ties.
    order = ["key", F.desc("is_query"), "id"]
    is_vector = (~F.col("is_query")).cast("bigint")
    ranked = with_running_total(
        with_range_stripes(keyed, ["curve", *order]), "curve", order, is_vector, "at"
    )
    by_curve = F.sort_array(F.collect_list(F.struct("curve", "at")))
    positions = ranked.groupBy("id", "is_query").agg(by_curve["at"].alias("positions"))
    return unique.join(positions, ["id", "is_query"])


def _estimate_window(placed: DataFrame, k: int, search: SearchConfig) -> int:
    """Compare some queries with all vectors, and see how far along the curves the nearest lie."""
    draw = F.xxhash64("id", F.lit(search.seed))
    chosen = placed.filter("is_query").orderBy(draw, "id").limit(search.probe_queries)
    probes = _Points.of(chosen.toArrow())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batch_knn(probes, _Points.of(batch), k, None).to_batches()

    truth = _select_top_k(
        placed.filter(~F.col("is_query")).mapInArrow(compare, CANDIDATE_SCHEMA), k
    )
    reaches = truth.select("reach").toArrow()["reach"].to_numpy()
    if not len(reaches):
        return 0
    window = int(np.quantile(reaches, search.target_recall, method="higher"))
    log.info(
        "Windows of %d give the probes a recall of %.3f",
        window,
        np.mean(reaches <= window),
    )
    return window


def _assign_tiles(
    placed: DataFrame, window: int, dimension: int, search: SearchConfig
) -> DataFrame:
    """Each vector in its ``tile`` of every curve, and each query in the tiles that it overlaps.

    A tile that many queries overlap is repeated in slices, each with a share of them.
    """
    room = max(1, NUMBERS_AT_ONCE // dimension)
    size = min(search.tile_vectors, room, max(MIN_TILE_SIZE, window // 2))

    def in_tiles(points: DataFrame, first: Column, last: Column) -> DataFrame:
        stretches = F.sequence(
            F.floor(F.greatest(first, F.lit(0)) / size), F.floor(last / size)
        )
        return (
            points.select("*", F.posexplode("positions").alias("curve", "at"))
            .withColumn("stretch", F.explode(stretches))
            .withColumn("tile", F.col("stretch") * search.curves + F.col("curve"))
            .select(
                "tile", "id", "is_query", "vector", F.array("at").alias("positions")
            )
        )

    at = F.col("at")
    visits = in_tiles(placed.filter("is_query"), at - window, at + window - 1)
    members = in_tiles(placed.filter(~F.col("is_query")), at, at)
    visited = materialize(visits.groupBy("tile").agg(F.count("*").alias("visits")))
    slices = F.ceil(F.col("visits") / min(search.tile_queries, room))
    own_slices = F.when(F.col("is_query"), F.array(F.pmod(F.xxhash64("id"), slices)))
    return (
        skew_join_groups(visits.unionByName(members), visited, "tile", "visits")
        .withColumn(
            "slice", F.explode(own_slices.otherwise(F.sequence(F.lit(0), slices - 1)))
        )
        .drop("visits")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best; a vector that several curves found has one rank and one row."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .groupBy("query_id", "rank", "vec_id")
        .agg(F.min("score").alias("score"), F.min("reach").alias("reach"))
    )


class _Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Points":
        positions = _to_matrix(rows["positions"], np.int64)
        return cls(rows["id"].to_numpy(), _to_matrix(rows["vector"]), positions)

    def take(self, rows: np.ndarray | slice) -> "_Points":
        return _Points(*(column[rows] for column in self))


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, kind: type = np.float64
) -> np.ndarray:
    return (
        list_values(lists)[1].astype(kind).reshape(len(lists), -1 if len(lists) else 0)
    )


def _batch_knn(
    queries: _Points, others: _Points, k: int, window: int | None
) -> pa.Table:
    """Each query's ``k`` nearest others; ``reach`` is the narrowest window that holds one.

    With a ``window``, the points are on one curve and the others in its order.
    """
    found = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int64),
        )
    ]
    if len(queries.ids) and len(others.ids):
        # One matrix product shortlists; it rounds differently, so the scores are worked out anew.
        squares = np.einsum("vd,vd->v", others.vectors, others.vectors)
        nearest_to = partial(_single_query_knn, others, squares.max(), k, window)
        at_once = max(1, NUMBERS_AT_ONCE // len(others.ids))
        for first in range(0, len(queries.ids), at_once):
            some = queries.take(slice(first, first + at_once))
            found += map(
                nearest_to, *some, squares - 2 * some.vectors @ others.vectors.T
            )
    columns = map(np.concatenate, zip(*found))
    return pa.table(dict(zip(("query_id", "vec_id", "score", "reach"), columns)))


def _single_query_knn(
    others: _Points,
    largest_square: float,
    k: int,
    window: int | None,
    query_id: int,
    vector: np.ndarray,
    positions: np.ndarray,
    estimates: np.ndarray,
) -> tuple[np.ndarray, ...]:
    first, stop = 0, len(others.ids)
    if window is not None:
        first, stop = np.searchsorted(
            others.positions.ravel(), positions + [-window, window]
        )
    estimates, limit = estimates[first:stop], np.inf
    if len(estimates) > k:
        # One more than k is shortlisted, as one of them may be the query itself.
        allowance = ROUNDING_TOLERANCE * (largest_square + vector @ vector)
        limit = np.partition(estimates, k)[k] + allowance
    rows = first + np.flatnonzero(~(estimates > limit))
    near = others.take(rows[others.ids[rows] != query_id])
    scores = np.sqrt(np.cumsum((near.vectors - vector) ** 2, axis=1)[:, -1])
    best = np.lexsort((near.ids, scores))[:k]
    ahead = near.positions[best] - positions
    reach = np.where(ahead >= 0, ahead + 1, -ahead).min(axis=1)
    return np.full(len(best), query_id), near.ids[best], scores[best], reach
