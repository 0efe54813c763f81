"""Streaming file sources and helpers for writing micro-batches to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from voltlake.sources.files import to_landed_rows

# Prevents a backlog from becoming one huge batch that must be fully reprocessed on failure.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they land in ``source_dir``."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(source_dir)


def read_jsonl_stream(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Stream JSON Lines files as they land in ``<source_dir>/<feed>``, one row per line."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return to_landed_rows(
        reader.text(f"{source_dir}/{feed}", lineSep="\n", pathGlobFilter="*.jsonl"),
        "\n",
    )


def write_batches(
    stream_df: DataFrame,
    target_path: str,
    write_fn: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_fn(df, label)`` per micro-batch via `start`; replays reuse the same label."""
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: write_fn(df, f"batch-{batch_id}")
    )
    return start(writer, target_path, every)


def start(
    writer: DataStreamWriter, target_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that either processes available data and stops, or triggers at an interval.

    ``every`` is the trigger interval, such as '1 minute'. The checkpoint is stored under
    ``target_path`` so that it stays consistent with the table's committed batch IDs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target_path}/_progress")
        .trigger(**trigger)
        .start()
    )
