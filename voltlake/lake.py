"""Data lake layout and table access under a single storage root."""

import logging
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from voltlake.catalog import LazyTables, Tables, with_layer_prefix
from voltlake.history.loads import MAIN_BRANCH
from voltlake.history.store import LoadStore
from voltlake.quality.checks import RESULT_SCHEMA, Check, Scan, scan
from voltlake.runtime import create_scratch_dir
from voltlake.storage import filesystem
from voltlake.storage.journal import Journal, utc_now
from voltlake.storage.table import Table
from voltlake.sync.keyed import KeyedTable

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Directories alongside the medallion layers: converted files, quarantined rows, sync and
# streaming targets, and job outputs.
CONVERTED, QUARANTINE = "converted", "quarantine"
SYNCED, STREAMED = "synced", "streamed"
REPORTS = "reports"
RESULTS = "results"
FAILED_ROWS = "failed_rows"
TABLE_LAYERS = (
    BRONZE,
    SILVER,
    GOLD,
    QUARANTINE,
    SYNCED,
    STREAMED,
    REPORTS,
    RESULTS,
    FAILED_ROWS,
)
# Holds a separate lake for each non-main branch or point-in-time build.
VERSIONS = "versions"


@dataclass(frozen=True)
class Lake:
    """A data lake with one directory per layer and one for the run and check result journals.

    Bronze retains every load, organized by branch. Tables in the other layers are rebuilt from it.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Open the lake at ``root``, defaulting to an empty, application-scoped temporary lake."""
        return cls(spark, root or create_scratch_dir(spark, "lake"))

    @property
    def bronze(self) -> LoadStore:
        """The load store for the raw feeds."""
        return LoadStore(self.spark, self.path(BRONZE))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def version(
        self, branch: str = MAIN_BRANCH, as_of: datetime | None = None
    ) -> "Lake":
        """Return the lake for a branch or point in time, or this lake for the current main."""
        if branch == MAIN_BRANCH and as_of is None:
            return self
        name = f"branch-{quote(branch, safe='')}" + (
            f"@{as_of:%Y%m%dT%H%M%S.%f}" if as_of else ""
        )
        return Lake(self.spark, self.path(VERSIONS, name))

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table in a non-bronze layer. The table need not exist yet."""
        return Table(self.spark, self.path(layer, name))

    def layer(self, layer: str, as_of: datetime | None = None) -> Tables:
        """Return the tables in a layer, optionally as of a UTC timestamp."""
        if layer == BRONZE:
            return self.bronze.tables(as_of=as_of)

        def read_table(name: str) -> DataFrame:
            keyed_table = KeyedTable.found_at(self.spark, self.path(layer, name))
            return (keyed_table or self.table(layer, name)).read(as_of=as_of)

        return LazyTables(
            filesystem.list_names(self.spark, self.path(layer)), read_table
        )

    def tables(self, as_of: datetime | None = None) -> Tables:
        """Return the tables in all layers, keyed by ``<layer>_<table>``."""
        return ChainMap(
            *(
                with_layer_prefix(layer, self.layer(layer, as_of))
                for layer in TABLE_LAYERS
            )
        )

    def journal(self, name: str, schema: str) -> Journal:
        """Return the named journal, one of the lake's metadata tables."""
        return Journal(self.spark, self.path("journals", name), schema)

    def check(
        self,
        suite: str,
        tables: Tables,
        checks: Sequence[Check],
        run_id: str | None = None,
    ) -> Scan:
        """Run a check suite, store its results and log the outcome. The tables are not modified."""
        return self.record_checks(suite, scan(self.spark, tables, checks), run_id)

    def record_checks(
        self, suite: str, scan_result: Scan, run_id: str | None = None
    ) -> Scan:
        """Store a check suite's results and log the outcome."""
        metadata = {"suite": suite, "run_id": run_id, "checked_at": utc_now()}
        self._check_journal().append(
            {**metadata, **asdict(result)} for result in scan_result.results
        )
        log.log(
            logging.INFO if scan_result.passed else logging.WARNING,
            "%s %s",
            suite,
            scan_result,
        )
        return scan_result

    def check_results(self) -> DataFrame:
        """Return all stored data quality check results."""
        return self._check_journal().read()

    def _check_journal(self) -> Journal:
        metadata_schema = "suite string, run_id string, checked_at timestamp_ntz"
        return self.journal("check_results", f"{metadata_schema}, {RESULT_SCHEMA}")
