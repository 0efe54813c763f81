"""Exact deduplication using an extendible hash index on shared storage.

    index/directory/       latest generation of each bucket; a new version commits an insert
    index/buckets/<n>/     entries of the buckets written by insert (generation) n, sorted by key

An entry holds a distinct text, the row to keep and the number of rows with that text. The hash is
only used for partitioning: collisions are resolved by chaining, and texts are compared byte for
byte. Duplicates are also merged before the shuffle, so even a text that makes up a third of the
corpus is sent to its partition only once per input batch.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.functions.literals import named_column
from voltlake.llm.batches import map_batches
from voltlake.llm.frames import skew_join_groups, get_shuffle_partitions
from voltlake.llm.hash_directory import KEY_BITS, MAX_DEPTH, Directory
from voltlake.runtime import broadcast_if_small, materialize, create_scratch_dir
from voltlake.storage import filesystem
from voltlake.storage.table import Table

BUCKET_BYTES = 1024**2
BYTES_PER_PARTITION = 64 * 1024**2
ENTRY_OVERHEAD_BYTES = 32
MIN_ENTRIES_PER_BUCKET = 8
MAX_BUCKETS_IN_FILTER = 256


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with identical text of any length, the one with the largest id is kept. Null text is
    treated as empty, and null ids rank lowest. Rows with the same id and text each count toward
    ``group_size`` and get the same result. Empty input gives an empty result, and other columns
    are ignored.

    If ``index_path`` is given, the index is persisted there and the rows are also deduplicated
    against everything indexed by earlier calls.
    """
    index = HashIndex(
        docs.sparkSession, index_path or create_scratch_dir(docs.sparkSession, "index")
    )
    doc_id = named_column(id_column)
    text = named_column(text_column)
    return index.insert(docs.select(doc_id.alias("doc_id"), text.alias("text")))


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return exactly one row per `find_exact_duplicates` group, with all columns unchanged.

    Ties on the id are broken by a hash of the other columns. Full rows are stored in the index
    entries, so the texts are shuffled only once.
    """
    column_mapping = {id_column: "doc_id", text_column: "text"}
    internal_columns = [
        column_mapping.get(name, f"column_{position}")
        for position, name in enumerate(docs.columns)
    ]
    index = HashIndex(docs.sparkSession, create_scratch_dir(docs.sparkSession, "index"))
    index.add(docs.toDF(*internal_columns))
    return index.kept_rows().select(internal_columns).toDF(*docs.columns)


@dataclass(frozen=True)
class HashIndex:
    """A single-writer hash index at ``path`` that must always use the same ``hash_of``.

    Input rows have ``doc_id``, ``text`` and any other columns, with the same schema in every
    insert. An insert rewrites only the affected buckets, and an interrupted insert leaves the
    index unchanged. At `MAX_DEPTH` the directory stops doubling and buckets can exceed
    ``bucket_bytes``, which is safe because merge tasks buffer only one chain between batches.
    """

    spark: SparkSession
    path: str
    bucket_bytes: int = BUCKET_BYTES
    hash_of: Callable[[Column], Column] = F.xxhash64

    def add(self, df: DataFrame) -> None:
        """Add rows to the index."""
        self._write(df, materialize(self._keys(df).drop("doc_id")))

    def insert(self, df: DataFrame) -> DataFrame:
        """Add rows to the index and return per-row results, as in `find_exact_duplicates`."""
        keys = materialize(self._keys(df))
        entries = self._write(df, keys)
        group_columns = ["keep_id", "group_size", "text_sha256"]
        # A chain length of 1 means all texts with that key are equal, so joining on it is safe.
        collision_free_entries = entries.filter(F.col("chain") == 1).select(
            "key", *group_columns
        )
        matches = skew_join_groups(
            keys, collision_free_entries, "key", "group_size"
        ).select("doc_id", *group_columns)
        colliding_entries = entries.filter(F.col("chain") > 1)
        if not colliding_entries.isEmpty():
            text_matches = skew_join_groups(
                df.select("doc_id", _text_or_empty().alias("text")),
                materialize(
                    colliding_entries.select(
                        _text_or_empty().alias("text"), *group_columns
                    )
                ),
                "text",
                "group_size",
            )
            matches = matches.unionByName(text_matches.drop("text"))
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return matches.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def kept_rows(self) -> DataFrame:
        """Return the row kept for each distinct text. The index must already have been written."""
        directory = self.directory()
        entries = self._read(directory, directory.generations > 0)
        return entries.select("text", "record.*")

    def directory(self) -> Directory:
        """Return the last committed directory, or one with a single empty bucket if none exists."""
        if not self._directory_table().exists():
            return Directory.of_buckets(np.array([1]), np.array([0]))
        listing = self._directory_table().read().toArrow()
        return Directory.of_buckets(
            listing["bucket"].to_numpy(), listing["generation"].to_numpy()
        )

    def _write(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Upsert rows into the buckets their keys map to, and return those buckets' entries."""
        generation_dirs = filesystem.list_names(self.spark, f"{self.path}/buckets")
        generation = max(map(int, generation_dirs), default=0) + 1
        directory = self.directory()
        entries = self._as_entries(df)
        histogram = _key_range_histogram(keys, directory.depth)
        # The first insert writes its single bucket even when empty, to record the schema.
        affected_slots = (directory.loads(histogram) > 0) | (directory.generations == 0)
        if directory.generations[affected_slots].any():
            existing_entries = self._read(directory, affected_slots)
            entries = entries.unionByName(existing_entries.select(entries.columns))
            keys = keys.select("key", "load").unionByName(
                existing_entries.select("key", "load")
            )
        generations = np.where(affected_slots, generation, directory.generations)
        directory, total_load = self._grow(
            replace(directory, generations=generations), keys, histogram
        )

        num_partitions = max(
            min(get_shuffle_partitions(self.spark), len(directory.depths)),
            total_load // BYTES_PER_PARTITION,
        )
        routed = entries.withColumns(
            dict.fromkeys(["bucket", "owner"], F.lit(0).cast("bigint"))
        )
        routed = map_batches(
            routed,
            partial(_combine_and_partition, directory, num_partitions),
            routed.schema,
        )
        partitioned = routed.repartitionById(num_partitions, F.col("owner").cast("int"))
        merged = (
            map_batches(
                partitioned.sortWithinPartitions("key"), _merge_key_range, routed.schema
            )
            .drop("owner")
            .withColumns(
                {"load": self._load(), "text_sha256": F.sha2(_text_or_empty(), 256)}
            )
            .withColumn("generation", F.lit(generation).cast("bigint"))
        )
        merged.write.parquet(self._folder(generation), compression="zstd")
        self._directory_table().replace(
            self._listing(directory, slice(None)).coalesce(1)
        )
        return self.spark.read.schema(merged.schema).parquet(self._folder(generation))

    def _grow(
        self, directory: Directory, keys: DataFrame, histogram: np.ndarray
    ) -> tuple[Directory, int]:
        """Split buckets until the distinct keys fit, and return the directory and total load."""
        distinct_keys = keys.select("key", "load").distinct()
        max_load = directory.loads(histogram).max()
        while True:
            extra_depth = math.ceil(math.log2(max(1, max_load / self.bucket_bytes))) + 1
            depth = min(directory.depth + extra_depth, MAX_DEPTH)
            histogram = _key_range_histogram(distinct_keys, depth)
            directory = directory.split(histogram, self.bucket_bytes)
            max_load = directory.loads(histogram).max()
            if max_load <= self.bucket_bytes or depth == MAX_DEPTH:
                return directory, int(histogram.sum())

    def _read(self, directory: Directory, slots: np.ndarray) -> DataFrame:
        """Read the current entries of the buckets selected by the ``slots`` mask."""
        generations = np.unique(directory.generations[slots])
        buckets = directory.buckets()[slots]
        entries = self.spark.read.parquet(*map(self._folder, generations))
        if len(generations) == 1 and slots.all():
            return entries
        if len(buckets) <= MAX_BUCKETS_IN_FILTER:
            entries = entries.filter(F.col("bucket").isin(np.unique(buckets).tolist()))
        listing = broadcast_if_small(self._listing(directory, slots))
        return entries.join(listing, ["bucket", "generation"], "semi")

    def _listing(self, directory: Directory, slots: np.ndarray | slice) -> DataFrame:
        buckets, first_indices = np.unique(
            directory.buckets()[slots], return_index=True
        )
        listing = pa.table(
            {
                "bucket": buckets,
                "generation": directory.generations[slots][first_indices],
            }
        )
        schema = StructType.fromDDL("bucket bigint, generation bigint")
        return self.spark.createDataFrame(listing, schema)

    def _as_entries(self, df: DataFrame) -> DataFrame:
        record = F.struct(
            *(named_column(name) for name in df.columns if name != "text")
        )
        return df.select(
            self._key().alias("key"),
            F.col("text").cast("string"),
            F.col("doc_id").alias("keep_id"),
            F.xxhash64(record.cast("string")).alias("tie"),
            record.alias("record"),
            *(F.lit(1).cast("bigint").alias(name) for name in ("group_size", "chain")),
        )

    def _keys(self, df: DataFrame) -> DataFrame:
        return df.select("doc_id", self._key().alias("key"), self._load().alias("load"))

    def _key(self) -> Column:
        return F.shiftrightunsigned(
            self.hash_of(_text_or_empty()).cast("bigint"), 64 - KEY_BITS
        )

    def _load(self) -> Column:
        # Splitting cannot shrink a single long text, so cap its load at a fraction of a bucket.
        max_entry_bytes = max(1, self.bucket_bytes // MIN_ENTRIES_PER_BUCKET)
        entry_bytes = (
            F.octet_length(_text_or_empty()).cast("bigint") + ENTRY_OVERHEAD_BYTES
        )
        return F.least(entry_bytes, F.lit(max_entry_bytes))

    def _folder(self, generation: int) -> str:
        return f"{self.path}/buckets/{generation}"

    def _directory_table(self) -> Table:
        return Table(self.spark, f"{self.path}/directory")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _key_range_histogram(keys: DataFrame, depth: int) -> np.ndarray:
    """Return the total load for each ``depth``-bit key prefix."""
    prefix = F.shiftright("key", KEY_BITS - depth).alias("prefix")
    loads = keys.groupBy(prefix).agg(F.sum("load").alias("load")).toArrow()
    histogram = np.zeros(1 << depth, np.int64)
    histogram[loads["prefix"].to_numpy()] = loads["load"].to_numpy()
    return histogram


def _combine_and_partition(
    directory: Directory, owners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates within each batch, then assign each entry its bucket and partition."""
    for batch in map(_merge_duplicates, batches):
        slots = directory.slots(batch["key"].to_numpy())
        partition_ids = slots * owners >> directory.depth
        yield _with_values(batch, bucket=directory.buckets(slots), owner=partition_ids)


def _merge_key_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge duplicates across the batches of one key range. Input must be sorted by key."""
    pending_chain = []
    for batch in batches:
        merged = _merge_duplicates(pa.concat_batches([*pending_chain, batch]))
        num_complete = len(merged) - merged["chain"][-1].as_py()
        pending_chain = [merged.take(np.arange(num_complete, len(merged)))]
        yield merged[:num_complete]
    yield from pending_chain


@dataclass
class _ChainEntry:
    """One distinct text in a key's collision chain."""

    text: pa.Buffer
    row: int
    copies: int = 0


def _merge_duplicates(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Return one entry per distinct text, keeping entries with the same key adjacent."""
    keys, ids, tiebreakers, group_sizes = (
        entries[name].to_pylist() for name in ("key", "keep_id", "tie", "group_size")
    )
    ranks = [
        (doc_id is not None, doc_id, tiebreaker)
        for doc_id, tiebreaker in zip(ids, tiebreakers)
    ]
    chains: dict[int, list[_ChainEntry]] = {}
    for row, value in enumerate(entries["text"]):
        text = value.as_buffer() if value.is_valid else pa.py_buffer(b"")
        chain = chains.setdefault(keys[row], [])
        entry = next((entry for entry in chain if entry.text.equals(text)), None)
        if entry is None:
            chain.append(entry := _ChainEntry(text, row))
        elif (ranks[row], value.is_valid) > (ranks[entry.row], False):
            entry.row = row
        entry.copies += group_sizes[row]
    merged = [
        (entry.row, entry.copies, len(chain))
        for chain in chains.values()
        for entry in chain
    ]
    row_indices, merged_sizes, chain_lengths = (
        np.array(merged, np.int64).reshape(-1, 3).T
    )
    return _with_values(
        entries.take(row_indices), group_size=merged_sizes, chain=chain_lengths
    )


def _with_values(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    for name, values in columns.items():
        field_index = batch.schema.get_field_index(name)
        batch = batch.set_column(
            field_index, batch.schema.field(field_index), pa.array(values)
        )
    return batch
