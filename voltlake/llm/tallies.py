"""Aggregate corpus-wide key counts and join them back to the document blocks containing each key.

This combines a group-by and a join using one shuffle in each direction. A block sends each shard
one request row with its distinct keys for that shard and their counts. The shard aggregates all
requests and returns the totals in request order, so responses can omit the keys. Integers are
varint-encoded and sorted keys are delta-encoded, which takes about a fifth of the space of one row
per key. Each key is sent once per block regardless of frequency, and key cardinality is unbounded.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltlake.llm.batches import binary_array, binary_values, lengths_to_offsets

REQUEST_SCHEMA = "block int, shard int, keys binary, target binary, background binary"
SHARDS_PER_TASK = 4


def encode(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode non-negative integers into rows split at ``offsets`` (one row by default)."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_array(byte_offsets[offsets], data)


def decode(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint-encoded column into flattened values and row offsets."""
    byte_offsets, data = binary_values(column)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    sizes = np.diff(end_positions, prepend=-1)
    pending, bytes_read = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[sizes[pending] > bytes_read]
    return values, np.searchsorted(end_positions, byte_offsets)


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a well-mixed 62-bit hash of each key."""
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(2)).astype(np.int64)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of appearance and each input key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


class ShardRouting:
    """Assigns a block's distinct ``keys`` to shards and tracks their request and response order."""

    def __init__(self, keys: np.ndarray, num_shards: int):
        key_order = np.argsort(keys)
        shard_ids = ((hash_keys(keys[key_order]) >> 20) % num_shards).astype(
            np.min_scalar_type(num_shards)
        )
        shard_order = np.argsort(shard_ids, kind="stable")
        self.order = key_order[shard_order]
        self.keys = keys[self.order]
        shard_ids = shard_ids[shard_order].astype(np.int32)
        self.offsets = np.append(
            np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(keys)
        )
        self.shards = shard_ids[self.offsets[:-1]]

    def requests(
        self, block_id: int, target: np.ndarray, background: np.ndarray
    ) -> pa.RecordBatch:
        """Build one request row per destination shard with this block's keys and their counts."""
        deltas = np.diff(self.keys, prepend=0)
        shard_starts = self.offsets[:-1]
        deltas[shard_starts] = self.keys[shard_starts]
        return pa.record_batch(
            {
                "block": np.full(len(self.shards), block_id, np.int32),
                "shard": self.shards,
                "keys": encode(deltas, self.offsets),
                "target": encode(target[self.order], self.offsets),
                "background": encode(background[self.order], self.offsets),
            }
        )

    def read(self, responses: pa.Table, column: str) -> np.ndarray:
        """Decode one column of the shard responses into values in the original key order."""
        values = np.empty(len(self.order), np.int64)
        values[self.order] = decode(responses.sort_by("shard")[column])[0]
        return values


# Maps (shard id, distinct keys, target totals, background totals) to named values for those keys.
SummaryFunction = Callable[
    [int, np.ndarray, np.ndarray, np.ndarray], Mapping[str, np.ndarray | int]
]


def process_shard_requests(
    requests_df: DataFrame, num_shards: int, summary_fn: SummaryFunction, fields: str
) -> DataFrame:
    """Aggregate by shard and return one row per request with ``block``, ``shard`` and ``fields``.

    Arrays from ``summary_fn`` are encoded for each request's keys; scalars repeat on every row.
    """

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        deltas, offsets = decode(requests["keys"])
        # The cumulative sum may overflow; subtracting its value at each row's start cancels that.
        cumsum = lengths_to_offsets(deltas)
        keys, indices = factorize_keys(
            cumsum[1:] - np.repeat(cumsum[offsets[:-1]], np.diff(offsets))
        )
        target, background = (
            np.bincount(indices, decode(requests[name])[0]).astype(np.int64)
            for name in ("target", "background")
        )
        columns = {
            name: (
                encode(value[indices], offsets)
                if np.ndim(value)
                else np.full(len(requests), value)
            )
            for name, value in summary_fn(
                requests["shard"][0].as_py(), keys, target, background
            ).items()
        }
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **columns}
        )

    by_shard = requests_df.repartitionById(
        -(-num_shards // SHARDS_PER_TASK), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(aggregate_shard, f"block int, shard int, {fields}")
