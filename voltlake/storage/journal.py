"""Append-only metadata storage for load logs, run records and check results."""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from voltlake.runtime import create_small_dataframe
from voltlake.storage import filesystem


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in journals."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Journal:
    """An append-only table stored as a directory of JSON Lines files, one per `append`."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, entries: Iterable[Mapping[str, Any]]) -> None:
        """Persist a small batch of entries atomically."""
        jsonl = "".join(
            json.dumps(entry, default=datetime.isoformat) + "\n" for entry in entries
        )
        file_name = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.jsonl"
        filesystem.write_text(self.spark, self.path, file_name, jsonl)

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the journal does not exist."""
        if not filesystem.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.json(self.path, self.schema, mode="FAILFAST")
