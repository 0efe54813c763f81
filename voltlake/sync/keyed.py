"""An upsert table that keeps the latest row per key."""

import copy
import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.changes import newest, upsert
from voltlake.runtime import estimate_size_bytes, run_together
from voltlake.storage import filesystem
from voltlake.storage.merged import MergedTable
from voltlake.storage.table import Table

# Ordering columns that determine the latest version of a row, most significant first.
CUSTOMER_VERSION_ORDER = ("updated_at", "change_id")
SESSION_VERSION_ORDER = (
    "end_time",
    "start_time",
    "session_duration",
    "energy_consumed_kwh",
    "cost",
    "charging_rate",
    "station_id",
)

# At or above this changes-to-table size ratio, deduplicating the union is faster than a join.
COMPACTION_THRESHOLD_RATIO = 0.25
INITIAL_LOAD_LABEL = "starting-rows"
# Stores the key and ordering columns, which readers need to merge batches on read.
TABLE_DEFINITION_FILE = "keyed-table.json"


class KeyedTable:
    """An upsert table with data in ``<path>/rows`` and null-key changes in ``<path>/rejects``."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = key
        self.order = order
        self._rows = MergedTable(Table(spark, f"{path}/rows"), self._apply)
        self._rejects = Table(spark, f"{path}/rejects")

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Load the keyed table at ``path``, or return None if there is none."""
        if not filesystem.exists(spark, f"{path}/{TABLE_DEFINITION_FILE}"):
            return None
        return cls(
            spark,
            path,
            **json.loads(
                filesystem.read_text(spark, f"{path}/{TABLE_DEFINITION_FILE}")
            ),
        )

    def exclusive(self) -> "KeyedTable":
        """Return a single-writer copy that avoids directory listings during merges."""
        writer = copy.copy(self)
        writer._rows = MergedTable(self._rows.table.exclusive(), writer._apply)
        writer._rejects = self._rejects.exclusive()
        return writer

    def start_with(self, initial_df: DataFrame) -> None:
        """Run the initial load unless the table exists. Null and duplicate keys are allowed."""
        self._define()
        if not self._rows.table.exists():
            self._rows.table.replace(initial_df, INITIAL_LOAD_LABEL)

    def merge(self, changes_df: DataFrame, label: str) -> None:
        """Upsert a batch of changes. Retries are idempotent, even after a partial failure."""
        self._define()
        has_key = F.col(self.key).isNotNull()
        run_together(
            self.spark,
            lambda: self._rows.merge(changes_df.filter(has_key), label),
            lambda: self._rejects.append(changes_df.filter(~has_key), label),
        )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Read the table, optionally as of a UTC timestamp."""
        return self._rows.read(as_of)

    def rejects(self) -> DataFrame:
        """Return all changes rejected for having a null key."""
        return self._rejects.read()

    def _define(self) -> None:
        if not filesystem.exists(self.spark, f"{self.path}/{TABLE_DEFINITION_FILE}"):
            definition = json.dumps({"key": self.key, "order": list(self.order)})
            filesystem.write_text(
                self.spark, self.path, TABLE_DEFINITION_FILE, definition
            )

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        is_large_batch = estimate_size_bytes(
            changes_df
        ) >= COMPACTION_THRESHOLD_RATIO * estimate_size_bytes(base_df)
        # The initial load may have duplicate keys; deduplicating would drop even unchanged ones.
        if is_large_batch and not self._rows.table.has(INITIAL_LOAD_LABEL):
            return newest(base_df.unionByName(changes_df), [self.key], self.order)
        return upsert(base_df, changes_df, [self.key], self.order)
