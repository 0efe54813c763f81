"""Helpers for processing Arrow batches of text in size-limited chunks within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 6 * 1024**2
CHUNK_BYTES = 1024**2
CHUNK_ROWS = 4096
HASH_BATCH_SIZE = 65_536


def readable(text: Column) -> Column:
    """Sanitize text for tasks: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` within the byte and row limits.

    A text larger than ``max_bytes`` gets its own slice and is never split.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of text sanitized by `readable`.

    ``func`` must return one value per input text.
    """

    @F.arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )
        _release_memory()

    return apply_in_chunks(readable(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on text data, capping the batch size and releasing memory afterwards."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return limit_arrow_batch_bytes(df).mapInArrow(process_partition, schema)


def limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at `BATCH_BYTES`.

    Several copies of a batch are held off-heap at once. With Spark's default limit, text batches
    would exceed the memory overhead of a small executor.
    """
    spark = df.sparkSession
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused worker would otherwise retain across tasks."""
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words in order, with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    empty_indices = np.flatnonzero(~is_word)
    return words.filter(is_word), offsets - np.searchsorted(empty_indices, offsets)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    hashes = np.empty(len(strings), np.uint64)
    for start in range(0, len(strings), HASH_BATCH_SIZE):
        batch = strings[start : start + HASH_BATCH_SIZE].cast(pa.large_binary())
        digests = map(
            xxhash.xxh64_intdigest, batch.to_numpy(zero_copy_only=False), repeat(seed)
        )
        hashes[start : start + len(batch)] = np.fromiter(digests, np.uint64, len(batch))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric Arrow list array."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from byte offsets into ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_values(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow string or binary array, which must have no nulls."""
    large_binary = column.cast(pa.large_binary())
    large_binary = (
        large_binary.combine_chunks()
        if isinstance(large_binary, pa.ChunkedArray)
        else large_binary
    )
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )
