"""Versioned storage of full table loads, backed by Parquet directories and a commit log."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.catalog import LazyTables, MissingTableError, Tables
from voltlake.history.loads import LOG_SCHEMA, MAIN_BRANCH, current_loads, read_at_load
from voltlake.operators.joins import union_all
from voltlake.runtime import run_concurrently
from voltlake.storage import filesystem
from voltlake.storage.journal import Journal, utc_now


class Archive(NamedTuple):
    """An external load history: its commit log and each table's rows, tagged with ``load_id``."""

    log: DataFrame
    histories: Tables


@dataclass(frozen=True)
class LoadStore:
    """Stores loads under ``<root>/table=<name>/load_id=<id>``, with a commit log in ``<root>/log``.

    Data is written before the log entry, so a load is invisible until it is complete. A store may
    extend an ``archive``, which it reads in place and never modifies. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    root: str
    author: str = "voltlake"
    archive: Archive | None = None

    def log(self) -> DataFrame:
        """Return the commit log, with one row per committed load."""
        store_log = self._journal().read()
        return store_log.unionByName(self.archive.log) if self.archive else store_log

    def tables(
        self, branch: str = MAIN_BRANCH, as_of: datetime | None = None
    ) -> Tables:
        """Return all table snapshots visible on ``branch``, optionally as of a timestamp."""
        return self.tables_at(self.current_loads(branch, as_of))

    def current_loads(
        self, branch: str = MAIN_BRANCH, as_of: datetime | None = None
    ) -> dict[str, int]:
        """Map each table returned by `tables` to its load ID."""
        return current_loads(self.log(), branch, as_of) if self._has_log() else {}

    def tables_at(self, load_ids: Mapping[str, int]) -> Tables:
        """Lazily read each of the given tables at its load ID."""
        return LazyTables(
            sorted(load_ids), lambda table: self.read_load(table, load_ids[table])
        )

    def read_load(self, table: str, load_id: int) -> DataFrame:
        """Read the table snapshot for a load ID."""
        load_path = self._load_folder(table, load_id)
        if filesystem.exists(self.spark, load_path):
            return self.spark.read.parquet(load_path)
        if self.archive and table in self.archive.histories:
            return read_at_load(self.archive.histories[table], load_id).drop("load_id")
        raise MissingTableError(load_path)

    def row_load_ids(self, table: str) -> DataFrame:
        """Return only the ``load_id`` of each stored row, as other columns may vary by load."""
        dfs = [self.log().select("load_id").limit(0)]
        if filesystem.exists(self.spark, self._table_folder(table)):
            dfs.append(
                self.spark.read.schema("load_id bigint").parquet(
                    self._table_folder(table)
                )
            )
        if self.archive and table in self.archive.histories:
            dfs.append(self.archive.histories[table].select("load_id"))
        return union_all(dfs)

    def publish(
        self, tables: Tables, message: str, branch: str = MAIN_BRANCH
    ) -> Tables:
        """Write a new load of each table, commit them together and return the stored tables."""
        first_id, min_timestamp = self._next_id_and_time()
        load_ids = {table: first_id + offset for offset, table in enumerate(tables)}

        def write_load(table: str) -> DataFrame:
            load_path = self._load_folder(table, load_ids[table])
            tables[table].write.parquet(load_path)
            return self.spark.read.schema(tables[table].schema).parquet(load_path)

        stored_tables = dict(
            zip(tables, run_concurrently(self.spark, write_load, tables))
        )
        commit_metadata = {
            "branch": branch,
            "loaded_at": max(utc_now(), min_timestamp),
            "author": self.author,
            "message": message,
        }
        self._journal().append(
            {"load_id": load_id, "table_name": table, **commit_metadata}
            for table, load_id in load_ids.items()
        )
        return stored_tables

    def _next_id_and_time(self) -> tuple[int, datetime]:
        """Return the next load ID and a timestamp later than every commit.

        The ID exceeds all IDs in use, including those of uncommitted loads.
        """
        known_loads = self.log().select("load_id", "loaded_at")
        for history in self.archive.histories.values() if self.archive else ():
            known_loads = known_loads.unionByName(
                history.select("load_id"), allowMissingColumns=True
            )
        max_values = known_loads.agg(F.max("load_id"), F.max("loaded_at"))
        max_id, max_timestamp = max_values.first() if self._has_log() else (None, None)
        written_ids = [
            int(name.removeprefix("load_id="))
            for folder in filesystem.list_names(self.spark, self.root)
            if folder.startswith("table=")
            for name in filesystem.list_names(self.spark, f"{self.root}/{folder}")
        ]
        next_timestamp = (max_timestamp or datetime.min) + timedelta(microseconds=1)
        return max([max_id or 0, *written_ids]) + 1, next_timestamp

    def _has_log(self) -> bool:
        return bool(self.archive) or filesystem.exists(self.spark, self._journal().path)

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.root}/log", LOG_SCHEMA)

    def _table_folder(self, table: str) -> str:
        return f"{self.root}/table={quote(table, safe='')}"

    def _load_folder(self, table: str, load_id: int) -> str:
        return f"{self._table_folder(table)}/load_id={load_id}"
