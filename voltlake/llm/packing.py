"""Bin-pack document pieces into as few training sequences as possible without splitting them.

Spark computes a histogram of piece lengths, `plan_sequences` converts it into packing patterns, and
each piece is assigned a slot by its rank among pieces of the same length. The plan therefore covers
the entire corpus, while no task holds more than one stripe of a single length.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.literals import named_column
from voltlake.llm.frames import with_hash_stripes, with_running_total
from voltlake.llm.packing_plan import PackingPattern, plan_sequences
from voltlake.runtime import broadcast_if_small, materialize, create_small_dataframe

SLOT_SCHEMA = (
    "length bigint, first_rank bigint, last_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    seed: int = 0,
    length_column: str = "length",
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are filled contiguously from offset 0, up to ``capacity``. Pieces of equal length are
    interchangeable and are ordered by a seeded hash of their columns, so packing is deterministic.
    Duplicate rows each get a slot. Pieces whose length is null, below 1 or above the capacity get
    nulls in both columns. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    other columns are preserved. Empty input returns an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = named_column(length_column).cast("bigint")
    row = F.struct("*")
    row_hash = F.xxhash64(F.lit(seed), row.cast("string")).alias("draw")
    hashed = materialize(
        pieces.select(length.alias("length"), row_hash, row.alias("row"))
    )
    histogram = (
        hashed.filter(F.col("length").between(1, capacity)).groupBy("length").count()
    )
    patterns = plan_sequences(dict(histogram.collect()), capacity)
    slots = create_small_dataframe(
        pieces.sparkSession, _iter_slots(patterns), SLOT_SCHEMA
    )

    ranked = with_running_total(
        with_hash_stripes(hashed, "draw"), "length", ["draw"], F.lit(1), "rank"
    )
    join_condition = (ranked["length"] == F.col("slot_length")) & F.col("rank").between(
        F.col("first_rank"), F.col("last_rank")
    )
    slots = broadcast_if_small(slots.withColumnRenamed("length", "slot_length"))
    return ranked.join(slots, join_condition, "left").select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * slot_length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence from packed `tokenize_and_chunk` output.

    Each row has ``sequence_id``, ``length``, the concatenated token ``ids``, and the ``doc_ids``
    and ``offsets`` of its pieces, which can be used to mask cross-document attention. Each
    aggregation group is a single sequence, so its size is bounded by the capacity.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.reduce(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the piece rank range and its placement for each length in each pattern."""
    sequence_id, assigned_counts = 0, Counter()
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.pieces.items(), reverse=True):
            num_pieces = copies * pattern.sequences
            yield {
                "length": length,
                "first_rank": assigned_counts[length],
                "last_rank": assigned_counts[length] + num_pieces - 1,
                "per_sequence": copies,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            assigned_counts[length] += num_pieces
            offset += copies * length
        sequence_id += pattern.sequences
