"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al. 2007).

Two fingerprints within Hamming distance d match on at least three of any d + 3 blocks. Each
distinct fingerprint is therefore assigned to one bucket per combination of three blocks, and only
fingerprints that share a bucket are compared. Exact duplicates share a fingerprint, so they add no
comparisons. Oversized buckets are split recursively on their remaining bits until every bucket is
small enough, with no loss of recall.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.literals import constant, named_column
from voltlake.llm.batches import (
    hash_strings,
    list_array,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from voltlake.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from voltlake.llm.frames import skew_join_groups, select_texts
from voltlake.operators.joins import union_all
from voltlake.runtime import broadcast_if_small, materialize, create_small_dataframe

BITS = 64
HASH_SEED = 42
SHARED_BLOCKS = 3
MAX_BUCKET_SIZE = 512
SHINGLES_AT_ONCE = 250_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Rows are connected if their `fingerprint` values differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.

    Null, empty and blank texts have a fingerprint of zero and are matched like any other text.
    Long texts are never truncated. Duplicate rows and duplicate ids are preserved, and sharing an
    id does not connect two rows. Empty input produces an empty result. Other columns are ignored.
    """
    texts_df = select_texts(docs, id_column, text_column)
    fingerprints_df = texts_df.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints_df), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, with all its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties on the id are broken by
    content hash.
    """
    doc_id = named_column(id_column)
    text = named_column(text_column)
    # Materialized sort keys have nullable fields. Match that type, or the join would add a cast,
    # lose the window's partitioning and shuffle all texts again.
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    sort_key_type = f"struct<unnamed boolean, id {id_type}, content bigint>"
    sort_key = F.struct(doc_id.isNull(), doc_id, F.xxhash64(text)).cast(sort_key_type)
    keyed_df = docs.select(
        sort_key.alias("doc_id"), text.alias("text"), F.struct("*").alias("row")
    )
    components_df = near_duplicates(keyed_df, shingle_words, max_distance)
    canonical_df = components_df.filter(
        F.col("doc_id") == F.col("component_id")
    ).select("doc_id")
    tiebreakers = [F.col("row")[name] for name in docs.columns if name != text_column]
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.struct(*tiebreakers).cast("string")
    )
    return (
        keyed_df.select(
            "doc_id", "row", F.row_number().over(dedup_window).alias("repeat")
        )
        .filter(F.col("repeat") == 1)
        .join(canonical_df.distinct(), "doc_id", "semi")
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash by strict bitwise majority of the text's shingle hashes.

    A shingle is ``shingle_words`` consecutive words, or all words if there are fewer, joined by
    spaces and ASCII-lowercased. Every occurrence of a repeated shingle is counted.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "bigint")


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add component columns to a materialized DataFrame of ``doc_id`` and non-null ``fingerprint``.

    ``max_bucket_size`` is the threshold for splitting a bucket; it does not affect the result.
    """
    if not 0 <= max_distance <= BITS - SHARED_BLOCKS:
        raise ValueError(f"The distance must lie between 0 and {BITS - SHARED_BLOCKS}")
    grouped = fingerprints_df.groupBy("fingerprint")
    distinct_df = materialize(
        grouped.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    )
    edges_df = _find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_size
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    with_roots_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = with_roots_df.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("component_size")
    )
    # Most documents are singletons, so join only against components with multiple members.
    clusters_df = materialize(components_df.filter(F.col("component_size") > 1))
    members_df = skew_join_groups(
        with_roots_df, clusters_df, "root", "component_size"
    ).drop("root", "first")
    return skew_join_groups(
        fingerprints_df, materialize(members_df), "fingerprint", "copies", "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def block_masks(base_mask: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Extend ``base_mask`` so any near-duplicate pair matching on it matches on a returned mask."""
    free_bits = [1 << bit for bit in range(BITS) if not base_mask >> bit & 1]
    num_blocks = max_distance + shared_blocks
    blocks = [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]
    masks = (base_mask | sum(subset) for subset in combinations(blocks, shared_blocks))
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def _find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return fingerprint edges with the same connected components as all near-duplicate pairs."""
    # A bucket above this size has enough unmasked bits left to split into blocks.
    size_limit = max(max_bucket_size, 2**max_distance)
    bucket_keys = ["mask", "block"]
    block = F.col("fingerprint").bitwiseAND(F.col("mask"))
    masks = constant(block_masks(0, max_distance, SHARED_BLOCKS), "array<bigint>")
    bucketed_df = fingerprints_df.withColumn("mask", F.explode(masks)).withColumn(
        "block", block
    )
    small_bucket_dfs = []
    while True:
        bucket_sizes_df = bucketed_df.groupBy(bucket_keys).count()
        oversized_df = materialize(
            bucket_sizes_df.filter(F.col("count") > size_limit).select(bucket_keys)
        )
        refined_masks = [
            {"mask": row.mask, "finer": mask}
            for row in oversized_df.select("mask").distinct().collect()
            for mask in block_masks(row.mask, max_distance, 1)
        ]
        if not refined_masks:
            break
        oversized_df = broadcast_if_small(oversized_df)
        small_bucket_dfs.append(bucketed_df.join(oversized_df, bucket_keys, "anti"))
        bucketed_df = materialize(
            bucketed_df.join(oversized_df, bucket_keys, "semi")
            .join(
                create_small_dataframe(
                    fingerprints_df.sparkSession,
                    refined_masks,
                    "mask bigint, finer bigint",
                ),
                "mask",
            )
            .select("fingerprint", F.col("finer").alias("mask"))
            .distinct()
        ).withColumn("block", block)
    return (
        union_all([*small_bucket_dfs, bucketed_df])
        .select("mask", "fingerprint")
        .repartition("mask", block)
        .sortWithinPartitions("mask", block, "fingerprint")
        .mapInArrow(partial(_verify_buckets, max_distance), EDGE_SCHEMA)
    )


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise per bucket and yield edges. Rows must be sorted by bucket."""
    masks = hashes = np.empty(0, np.int64)
    for batch in batches:
        indices = np.arange(len(hashes), len(hashes) + len(batch))
        masks = np.append(masks, batch["mask"])
        hashes = np.append(hashes, batch["fingerprint"])
        is_bucket_start = np.append(
            True, (np.diff(masks) != 0) | (np.diff(masks & hashes) != 0)
        )
        bucket_starts = np.maximum.accumulate(
            np.where(is_bucket_start, np.arange(len(hashes)), 0)
        )
        pairs, lag = [np.empty((2, 0), np.int64)], 1
        while len(indices := indices[indices - lag >= bucket_starts[indices]]):
            distances = np.bitwise_count(
                (hashes[indices] ^ hashes[indices - lag]).view(np.uint64)
            )
            match_indices = indices[distances <= max_distance]
            pairs.append(hashes[np.stack([match_indices, match_indices - lag])])
            lag += 1
        yield build_star_edges(*np.hstack(pairs))
        masks = masks[bucket_starts[-1] :]
        hashes = hashes[bucket_starts[-1] :]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = np.zeros((len(texts), 8, 8))
    for chunk_start in range(0, shingle_offsets[-1], SHINGLES_AT_ONCE):
        bounds = np.clip(shingle_offsets, chunk_start, chunk_start + SHINGLES_AT_ONCE)
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        starts = (
            np.arange(chunk_start, bounds[-1])
            + (word_offsets - shingle_offsets)[doc_indices]
        )
        hashes = hash_strings(
            _join_words(words, starts, widths[doc_indices]), HASH_SEED
        )
        # Deriving bit counts from per-byte histograms is faster than unpacking every hash.
        for byte_index, values in enumerate(
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                doc_indices * 256 + values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ byte_to_bits
    is_set = 2 * bit_counts.reshape(-1, BITS) > shingle_counts[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _join_words(words: pa.Array, starts: np.ndarray, widths: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(widths)
    word_indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], widths)
    return pc.binary_join(
        list_array(offsets, words.take(word_indices)), pa.scalar(" ", words.type)
    )
