"""Streaming ingestion of raw rows into bronze tables and keyed tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.catalog import MissingTableError
from voltlake.runtime import create_small_dataframe
from voltlake.sources.bronze import EXTRACTED_AT, FILE_NAME, stamp_ingest
from voltlake.sources.files import LANDED_SCHEMA
from voltlake.sources.records import parse_records, typed_fields
from voltlake.storage import filesystem
from voltlake.streaming.batches import start, write_batches
from voltlake.sync.keyed import KeyedTable

IS_REJECTED, REJECT = "is_rejected", "_reject"


@dataclass(frozen=True)
class StreamedFeed:
    """A streaming bronze table that stores rejected records in a separate partition.

    Uses Spark's built-in file sink, whose metadata log provides exactly-once writes and lists the
    committed files for readers. Each batch is parsed once, and nothing is held in memory.
    """

    spark: SparkSession
    path: str
    field_types: Mapping[str, str]

    def follow(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that appends the records of each landed file."""
        writer = (
            self._rows(files_df).writeStream.format("parquet").partitionBy(IS_REJECTED)
        )
        return start(writer.option("path", self._folder), self.path, every)

    def read(self) -> DataFrame:
        """Read the accepted rows as of the last committed batch."""
        return self._stored().filter(~F.col(IS_REJECTED)).drop(IS_REJECTED, REJECT)

    def rejects(self) -> DataFrame:
        """Return rejected records with their feed, file name, raw text and reject reason."""
        return self._stored().filter(IS_REJECTED).select(f"{REJECT}.*")

    @property
    def _folder(self) -> str:
        return f"{self.path}/records"

    def _stored(self) -> DataFrame:
        if not filesystem.exists(self.spark, self._folder):
            raise MissingTableError(self.path)
        schema = self._rows(
            create_small_dataframe(self.spark, [], LANDED_SCHEMA)
        ).schema
        return self.spark.read.schema(schema).parquet(self._folder)

    def _rows(self, files_df: DataFrame) -> DataFrame:
        is_rejected = F.col("reject_reason").isNotNull()
        reject_info = F.when(
            is_rejected, F.struct("feed", "file_name", "record", "reject_reason")
        )
        parsed_df = parse_records(files_df, csv_kinds=False).select(
            *typed_fields(self.field_types),
            F.col("file_name").alias(FILE_NAME),
            F.col("landed_at").alias(EXTRACTED_AT),
            reject_info.alias(REJECT),
            is_rejected.alias(IS_REJECTED),
        )
        return stamp_ingest(parsed_df, F.col(EXTRACTED_AT), self.field_types)


def merge_changes(
    changes_df: DataFrame, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Upsert a change stream, keeping the latest version per key regardless of arrival order."""
    return write_batches(changes_df, table.path, table.exclusive().merge, every)
