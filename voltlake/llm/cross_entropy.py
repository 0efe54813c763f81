"""Score documents by cross-entropy difference (Moore and Lewis 2010).

Two n-gram models are trained: a target model on the target documents and a background model on all
documents. They are otherwise identical. They share a vocabulary of the words that occur often
enough in the target, with all other words mapped to one unknown token; they use the same order and
Dirichlet smoothing; and the background counts are scaled down to the size of the target. With
scale s, counts c, N tokens and vocabulary size V, each model is

    P(w)     = (s c(w) + 1) / (s N + V)
    P(w | h) = (s c(h w) + prior P(w | h without its first word)) / (s c(h) + prior)

Scoring is leave-one-out: a document's own n-grams are excluded from c and N, so neither model
benefits from having been trained on it. The models are never collected or pruned. Their counts
stay distributed across the `tallies` shards, and each block of documents fetches those it needs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm import tallies
from voltlake.llm.batches import (
    BATCH_BYTES,
    iter_chunk_slices,
    hash_strings,
    list_array,
    map_batches,
    lengths_to_offsets,
    readable,
    offsets_to_segment_ids,
    split_words,
)
from voltlake.llm.frames import (
    with_hash_stripes,
    with_running_total,
    get_shuffle_partitions,
    select_texts,
)
from voltlake.runtime import broadcast_if_small, materialize

PUNCTUATION = r"[^\pL\pM\pN \t-\r]+"
# Slightly larger than an Arrow batch, so each batch normally becomes one block.
BLOCK_BYTES = BATCH_BYTES + 1024**2
BLOCK_ROWS = 100_000
BLOCKS_PER_TASK = 2
TOKENS_PER_SHARD = 1_000_000
# Words are keyed by 56 bits of their hash, which `tallies` encodes in eight bytes.
DROPPED_HASH_BITS = 8
UNKNOWN, BOUNDARY, FIRST_WORD = 0, 1, 2
WORD_BITS = 31

BLOCK_FIELDS = (
    "in_target array<boolean>, lengths array<bigint>, words binary, tokens binary"
)
VOCABULARY_FIELDS = "ids binary, size bigint"
SCORE_FIELDS = (
    "in_target boolean, tokens bigint, target_loss double, background_loss double"
)

_BlockTransform = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class NgramConfig:
    """Settings for both models: n-gram ``order``, smoothing ``prior`` and vocabulary threshold."""

    order: int = 2
    prior: float = 100.0
    min_count: int = 2

    def __post_init__(self) -> None:
        if min(self.order, self.min_count) < 1 or self.prior <= 0:
            raise ValueError(
                "The order, the prior and the least count must be positive"
            )


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    config: NgramConfig = NgramConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row by its similarity to the target, relative to the whole corpus.

    Returns ``doc_id``, ``in_target``, the ``tokens`` count, ``target_loss`` and
    ``background_loss`` in bits per token, and their difference as ``score``. Lower scores mean the
    text is closer to the target. Tokens are lowercased words, runs of other visible characters,
    and one boundary token at the end of each text. To use an external corpus as the target, append
    its rows to ``docs``.

    A null or empty text has only the boundary token, and long texts are not truncated. A null
    ``in_target`` is treated as false; with no target rows, all scores are 0. Every row is a
    separate document, including duplicates and rows with null ids. Empty input gives an empty
    result, and other columns are ignored.
    """
    target_flag = F.coalesce(in_target, F.lit(False)).alias("in_target")
    texts = select_texts(docs, id_column, text_column, target_flag).withColumn(
        "text", readable(F.col("text"))
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    blocks, num_blocks = _assign_block_ids(
        map_batches(texts, _encode_blocks, f"doc_ids array<{id_type}>, {BLOCK_FIELDS}")
    )
    doc_lengths = blocks.select(F.inline(F.arrays_zip("in_target", "lengths")))
    target_tokens, all_tokens = doc_lengths.agg(
        F.sum(F.when(F.col("in_target"), F.col("lengths"))), F.sum("lengths")
    ).first()
    min_shards = tallies.SHARDS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    shards = max(min_shards, (all_tokens or 0) // TOKENS_PER_SHARD)

    word_requests = map_batches(
        blocks, partial(_word_requests, shards), tallies.REQUEST_SCHEMA
    )
    build_vocabulary = partial(_build_vocabulary, shards, config.min_count)
    word_ids = materialize(
        tallies.process_shard_requests(
            word_requests, shards, build_vocabulary, VOCABULARY_FIELDS
        )
    )
    num_words = (
        word_ids.select("shard", "size").distinct().agg(F.sum("size")).first()[0]
    )
    stats = _CorpusStats(
        config,
        shards,
        target_tokens or 0,
        all_tokens or 0,
        FIRST_WORD + (num_words or 0),
    )

    def cogroup_with_blocks(
        responses: DataFrame, transform: _BlockTransform, schema: str
    ) -> DataFrame:
        desired_partitions = max(
            num_blocks // BLOCKS_PER_TASK, get_shuffle_partitions(docs.sparkSession)
        )
        num_partitions = min(desired_partitions, num_blocks or 1)
        left, right = (
            df.repartitionById(num_partitions, "block") for df in (blocks, responses)
        )
        cogrouped = left.groupBy("block").cogroup(right.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_responses: transform(block, block_responses), schema
        )

    ngram_requests = cogroup_with_blocks(
        word_ids, stats.requests, tallies.REQUEST_SCHEMA
    )
    counts = tallies.process_shard_requests(
        ngram_requests,
        shards,
        _target_and_background_totals,
        "target binary, background binary",
    )
    all_responses = counts.unionByName(word_ids, allowMissingColumns=True)
    losses = cogroup_with_blocks(
        all_responses, stats.losses, f"doc_id {id_type}, {SCORE_FIELDS}"
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the blocks and assign consecutive ids, so they spread evenly across tasks."""
    materialized = materialize(
        blocks.withColumn("origin", F.monotonically_increasing_id())
    )
    origins = materialized.select(
        "origin", F.xxhash64("origin").alias("draw"), F.lit(0).alias("corpus")
    )
    block_ids = with_running_total(
        with_hash_stripes(origins, "draw"), "corpus", ["draw"], F.lit(1), "block"
    )
    block_ids = materialize(block_ids.select("origin", F.col("block").cast("int")))
    return (
        materialized.join(broadcast_if_small(block_ids), "origin").drop("origin"),
        block_ids.count(),
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each chunk of documents as one row with its distinct word hashes and token ids.

    Token id 0 is the boundary; the other ids rank the block's words by descending frequency.
    """
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], BLOCK_BYTES, BLOCK_ROWS):
            docs = batch[chunk]
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(docs["text"]), PUNCTUATION, r" \0 "
            )
            words, offsets = split_words(normalized)
            encoded = words.dictionary_encode()
            hashes = hash_strings(encoded.dictionary) >> np.uint64(DROPPED_HASH_BITS)
            hashes, hash_indices = tallies.factorize_keys(hashes.astype(np.int64))
            tokens = hash_indices[encoded.indices.to_numpy()]
            by_frequency = np.argsort(-np.bincount(tokens), kind="stable")
            token_ids = np.argsort(by_frequency)[tokens] + 1
            block_offsets = np.array([0, len(docs)])
            yield pa.record_batch(
                {
                    "doc_ids": list_array(block_offsets, docs["doc_id"]),
                    "in_target": list_array(block_offsets, docs["in_target"]),
                    "lengths": list_array(
                        block_offsets, np.diff(offsets).astype(np.int64) + 1
                    ),
                    "words": tallies.encode(hashes[by_frequency]),
                    "tokens": tallies.encode(np.insert(token_ids, offsets[1:], 0)),
                }
            )


class _Block:
    """A decoded block of documents."""

    def __init__(self, row: pa.Table | pa.RecordBatch, shards: int):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.flags = row["in_target"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.in_target = np.repeat(
            self.flags.to_numpy(zero_copy_only=False), self.lengths
        )
        self.words = tallies.ShardRouting(tallies.decode(row["words"])[0], shards)
        self.tokens = tallies.decode(row["tokens"])[0]

    def counts(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count each value of ``indices`` in the target documents and in all documents."""
        total_counts = np.bincount(indices)
        return (
            np.bincount(indices[self.in_target], minlength=len(total_counts)),
            total_counts,
        )

    def grams(
        self, responses: pa.Table, order: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return distinct n-gram keys and, per n, the index of the n-gram ending at each token."""
        word_ids = self.words.read(
            responses.filter(pc.is_valid(responses["ids"])), "ids"
        )
        word_keys, indices = tallies.factorize_keys(np.append(BOUNDARY, word_ids))
        keys_by_order = [word_keys]
        indices_by_order = [indices[self.tokens]]
        keys = ids = word_keys[indices_by_order[0]]
        for length in range(2, order + 1):
            history = np.roll(keys, 1)
            history[self.offsets[:-1]] = BOUNDARY
            # Bigrams pack losslessly into one key; longer n-grams are keyed by a hash.
            prefix = (
                (history + 1) << WORD_BITS
                if length == 2
                else tallies.hash_keys(history + length)
            )
            keys = prefix + ids
            unique_keys, indices = tallies.factorize_keys(keys)
            indices_by_order.append(indices + sum(map(len, keys_by_order)))
            keys_by_order.append(unique_keys)
        return np.concatenate(keys_by_order), indices_by_order


def _word_requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block = _Block(batch.slice(row, 1), shards)
            target, background = block.counts(block.tokens)
            yield block.words.requests(block.number, target[1:], background[1:])


def _build_vocabulary(
    shards: int,
    min_count: int,
    shard: int,
    words: np.ndarray,
    target: np.ndarray,
    background: np.ndarray,
) -> dict[str, np.ndarray | int]:
    """Assign globally unique ids to one shard's vocabulary, giving frequent words smaller ids."""
    vocab_indices = np.flatnonzero(target >= min_count)
    vocab_indices = vocab_indices[
        np.lexsort((words[vocab_indices], -background[vocab_indices]))
    ]
    ids = np.full(len(words), UNKNOWN)
    ids[vocab_indices] = FIRST_WORD + shard + shards * np.arange(len(vocab_indices))
    if ids.max() >= 2**WORD_BITS - 1:
        raise ValueError("The vocabulary has too many words to number; raise min_count")
    return {"ids": ids, "size": len(vocab_indices)}


def _target_and_background_totals(
    shard: int, grams: np.ndarray, target: np.ndarray, background: np.ndarray
) -> dict[str, np.ndarray]:
    return {"target": target, "background": background}


@dataclass(frozen=True)
class _CorpusStats:
    """Model settings and corpus-level statistics needed by every task."""

    models: NgramConfig
    shards: int
    target_tokens: int
    all_tokens: int
    vocabulary_size: int

    def requests(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(row, self.shards)
        keys, indices_by_order = block.grams(responses, self.models.order)
        counts = block.counts(indices_by_order[0])
        for indices in indices_by_order[1:]:
            order_counts = block.counts(indices)
            counts = [
                np.append(acc, new[len(acc) :])
                for acc, new in zip(counts, order_counts)
            ]
        return pa.table(
            tallies.ShardRouting(keys, self.shards).requests(block.number, *counts)
        )

    def losses(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(row, self.shards)
        keys, indices_by_order = block.grams(responses, self.models.order)
        routing = tallies.ShardRouting(keys, self.shards)
        count_responses = responses.filter(pc.is_null(responses["ids"]))
        doc_key_offsets = offsets_to_segment_ids(block.offsets) * len(keys)
        doc_ngram_indices = [
            tallies.factorize_keys(doc_key_offsets + indices)[1]
            for indices in indices_by_order
        ]
        in_doc_counts = [
            np.bincount(indices).astype(np.int32)[indices]
            for indices in doc_ngram_indices
        ]

        def compute_loss(
            column: str, tokens: int, in_training: np.ndarray | bool
        ) -> np.ndarray:
            totals = routing.read(count_responses, column)
            leave_one_out_counts = [
                totals[indices] - counts * in_training
                for indices, counts in zip(indices_by_order, in_doc_counts)
            ]
            leave_one_out_tokens = (
                tokens - np.repeat(block.lengths, block.lengths) * in_training
            )
            probs = self._chances(
                block,
                leave_one_out_counts,
                leave_one_out_tokens,
                self.target_tokens / max(1, tokens),
            )
            return -np.add.reduceat(np.log2(probs), block.offsets[:-1]) / block.lengths

        return pa.table(
            {
                "doc_id": block.doc_ids,
                "in_target": block.flags,
                "tokens": block.lengths,
                "target_loss": compute_loss(
                    "target", self.target_tokens, block.in_target
                ),
                "background_loss": compute_loss("background", self.all_tokens, True),
            }
        )

    def _chances(
        self, block: _Block, counts: list[np.ndarray], tokens: np.ndarray, scale: float
    ) -> np.ndarray:
        """Return each token's smoothed probability from the counts of the n-grams ending at it."""
        prior = self.models.prior
        probs = (scale * counts[0] + 1) / (scale * tokens + self.vocabulary_size)
        for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
            history_counts = np.roll(lower_order_counts, 1)
            # Every text has one start and one end, so reuse the end boundary's count for the start.
            history_counts[block.offsets[:-1]] = counts[0][block.offsets[1:] - 1]
            probs = (scale * ngram_counts + prior * probs) / (
                scale * history_counts + prior
            )
        return probs
