"""A versioned table stored as numbered directories, one per write.

    sales/00000001-replace/
    sales/00000002-replace/          <- base of the current snapshot
    sales/00000003-append-batch-7/   <- appended to the current snapshot
    sales/00000004-replace/          <- uncommitted (no _SUCCESS marker), so ignored

Files are never overwritten or deleted, so a job can read the table it is replacing, and a failed
write leaves the previous version current. Concurrent writers are not supported.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltlake.catalog import MissingTableError
from voltlake.storage import filesystem

REPLACE, APPEND = "replace", "append"
PART_NAME = re.compile(rf"(\d+)-({REPLACE}|{APPEND})(?:-([\w.-]+))?")


class Part(NamedTuple):
    """The output directory of a single write."""

    number: int
    mode: str
    label: str | None
    path: str


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. Optional labels let retries detect committed writes."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    _listed: list[Part] | None = field(default=None, repr=False, compare=False)

    def exclusive(self) -> "Table":
        """Return a single-writer copy that caches the part listing and tracks its own writes."""
        return Table(
            self.spark, self.path, self.file_format, self.options, list(self._parts())
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return the data read back from storage."""
        return self._write(df, REPLACE, label)

    def create(self, df: DataFrame) -> DataFrame:
        """Like `replace`, but raise FileExistsError if the table already exists."""
        if self.exists():
            raise FileExistsError(f"Table already exists: {self.path}")
        return self.replace(df)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` unless a write with this label is already committed."""
        if label is None or not self.has(label):
            self._write(df, APPEND, label)

    def read(
        self, schema: StructType | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read the table, optionally as of a UTC timestamp.

        If ``schema`` is given, a missing table returns an empty DataFrame instead of raising.
        """
        parts = self.current_parts(as_of)
        if not parts and schema is None:
            raise MissingTableError(self.path)
        return self.read_parts(parts, schema)

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return any(self._finished(part) for part in reversed(self._parts()))

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed, even if later replaced."""
        return any(
            part.label == label and self._finished(part) for part in self._parts()
        )

    def current_parts(self, as_of: datetime | None = None) -> list[Part]:
        """Return the latest committed replace part and subsequent appends, oldest first."""
        snapshot_parts = []
        for part in (
            part for part in reversed(self._parts()) if self._finished(part, as_of)
        ):
            snapshot_parts.append(part)
            if part.mode == REPLACE:
                break
        return snapshot_parts[::-1]

    def read_parts(
        self, parts: list[Part], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given parts. Passing ``schema`` avoids a schema inference job."""
        paths = [part.path for part in parts]
        return self.spark.read.load(
            paths, self.file_format, schema, mergeSchema=len(paths) > 1, **self.options
        )

    def _write(self, df: DataFrame, mode: str, label: str | None) -> DataFrame:
        parts = self._parts()
        version = parts[-1].number + 1 if parts else 1
        part_name = f"{version:08d}-{mode}" + (f"-{label}" if label else "")
        if not PART_NAME.fullmatch(part_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        part = Part(version, mode, label, f"{self.path}/{part_name}")
        parts.append(part)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(part.path, self.file_format, **self.options)
        return self.read_parts([part], df.schema)

    def _parts(self) -> list[Part]:
        if self._listed is not None:
            return self._listed
        matches = map(PART_NAME.fullmatch, filesystem.list_names(self.spark, self.path))
        return [
            Part(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        ]

    def _finished(self, part: Part, as_of: datetime | None = None) -> bool:
        committed_at = filesystem.modified_at(self.spark, f"{part.path}/_SUCCESS")
        return committed_at is not None and (as_of is None or committed_at <= as_of)
