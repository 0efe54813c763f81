"""A merge-on-read table that applies change batches without a full rewrite per batch."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from voltlake.catalog import MissingTableError
from voltlake.storage import filesystem
from voltlake.storage.table import Part, Table


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read wrapper for ``table`` that applies changes with ``combine(base, changes)``.

    ``combine`` must give the same result regardless of batch boundaries, e.g. keeping the latest
    row or summing totals. Batches are normally appended as deltas and merged on read. The table is
    compacted only when the deltas reach ``rewrite_share`` of the base size or ``max_waiting`` in
    number, so the amortized cost of a merge is proportional to the batch size.
    """

    table: Table
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    rewrite_share: float = 0.5
    max_waiting: int = 200

    def exclusive(self) -> "MergedTable":
        """Return a single-writer copy that avoids directory listings during merges."""
        return replace(self, table=self.table.exclusive())

    def merge(self, changes_df: DataFrame, label: str) -> None:
        """Merge one batch in a single write, skipping it if its label is already committed."""
        if self.table.has(label):
            return
        parts = self.table.current_parts()
        if not parts:
            self.table.replace(self.combine(changes_df.limit(0), changes_df), label)
        elif self._is_due_for_rewrite(parts[0], parts[1:]):
            base_df = self.table.read_parts(parts[:1], changes_df.schema)
            deltas_df = self.table.read_parts(parts[1:], changes_df.schema)
            self.table.replace(
                self.combine(base_df, deltas_df.unionByName(changes_df)), label
            )
        else:
            self.table.append(changes_df, label)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Read the table with all committed batches applied, optionally as of a UTC timestamp."""
        parts = self.table.current_parts(as_of)
        if not parts:
            raise MissingTableError(self.table.path)
        latest_part_df = self.table.read_parts(parts[-1:])
        if len(parts) == 1:
            return latest_part_df
        return self.combine(
            self.table.read_parts(parts[:1], latest_part_df.schema),
            self.table.read_parts(parts[1:], latest_part_df.schema),
        )

    def _is_due_for_rewrite(self, base_part: Part, delta_parts: list[Part]) -> bool:
        def get_size_bytes(part: Part) -> int:
            return filesystem.folder_size_bytes(self.table.spark, part.path)

        return bool(delta_parts) and (
            len(delta_parts) >= self.max_waiting
            or sum(map(get_size_bytes, delta_parts))
            >= self.rewrite_share * get_size_bytes(base_part)
        )
