"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.frames import skew_join_groups
from voltlake.runtime import materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGE_BATCH_SIZE = 500_000


def connected_components(
    edges: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Each input edge points from a ``node`` to a smaller ``root``. The smallest node in each
    component has no row in the result.

    Two steps alternate, as in Kiveris et al. (2014). Each task merges its edges into star graphs,
    connecting the roots of any node that has several. Pointer jumping then redirects each edge to
    its root's root, halving the tree depth. Every iteration is materialized, so losing an executor
    only requires recomputing the current one.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_sorted(batches, links_at_once)

    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node", "root")
        star_edges = materialize(sorted_edges.mapInArrow(merge_partition, EDGE_SCHEMA))
        unconverged_nodes = materialize(_find_unconverged_nodes(star_edges))
        if unconverged_nodes.isEmpty():
            return star_edges
        with_parents = skew_join_groups(
            star_edges, unconverged_nodes, "root", "mentions", "left"
        )
        edges = with_parents.select("node", F.coalesce("parent", "root").alias("root"))


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one star graph per connected component, sorted by node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _merge_sorted(
    batches: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    def merge_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = (
            np.concatenate([part[col] for part in buffer]) for col in ("node", "root")
        )
        return build_star_edges(nodes, roots)

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= buffer_size:
            star_edges = merge_buffer(buffer)
            # Carry over the last edge, since its node may have more edges in the next batch.
            buffer = [star_edges[-1:]]
            yield star_edges[:-1]
    if buffer:
        yield merge_buffer(buffer)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the non-root nodes that appear in multiple edges, each with its smallest parent."""
    as_node = F.struct(F.col("node").alias("root"), F.col("root").alias("parent"))
    as_root = F.struct("root", F.lit(None).cast("bigint").alias("parent"))
    return (
        edges.select(F.inline(F.array(as_node, as_root)))
        .groupBy("root")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("mentions"))
        .filter(F.col("parent").isNotNull() & (F.col("mentions") > 1))
    )
