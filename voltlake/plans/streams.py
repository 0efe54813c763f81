"""Streaming jobs: the source each one reads and the lake table it updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltlake.catalog import LazyTables, Tables
from voltlake.datasets import SCHEMAS
from voltlake.lake import SILVER, STREAMED, Lake
from voltlake.sources.feeds import SESSION_FIELDS
from voltlake.streaming.batches import read_jsonl_stream, read_parquet_stream
from voltlake.streaming.charging import HourlyCharging, StationUtilization
from voltlake.streaming.ingest import StreamedFeed, merge_changes
from voltlake.sync.keyed import (
    CUSTOMER_VERSION_ORDER,
    SESSION_VERSION_ORDER,
    KeyedTable,
)

STREAM_NAMES = (
    "session_files",
    "latest_customers",
    "latest_sessions",
    "hourly_charging",
    "station_utilization",
)


class Streams:
    """The streaming jobs of a lake and their output tables."""

    def __init__(self, lake: Lake):
        spark, root = lake.spark, lake.path(STREAMED)
        self.lake = lake
        self.session_files = StreamedFeed(
            spark, f"{root}/session_files", SESSION_FIELDS
        )
        self.customers = KeyedTable(
            spark, f"{root}/latest_customers", "id", CUSTOMER_VERSION_ORDER
        )
        self.sessions = KeyedTable(
            spark, f"{root}/latest_sessions", "id", SESSION_VERSION_ORDER
        )
        self.hours = HourlyCharging(spark, f"{root}/hourly_charging")
        self.utilization = StationUtilization(spark, f"{root}/station_utilization")

    def start(
        self, name: str, source_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the named streaming query, reading from ``source_dir``.

        ``session_files`` reads the JSON Lines files in ``<source_dir>/charging_sessions``. The
        others read Parquet: change records for ``latest_customers``, and sessions for the rest.
        """

        def read_stream(dataset: str) -> DataFrame:
            return read_parquet_stream(self.lake.spark, source_dir, SCHEMAS[dataset])

        match name:
            case "session_files":
                lines = read_jsonl_stream(
                    self.lake.spark, source_dir, "charging_sessions"
                )
                return self.session_files.follow(lines, every)
            case "latest_customers":
                return merge_changes(
                    read_stream("customer_updates"), self.customers, every
                )
            case "latest_sessions":
                return merge_changes(
                    read_stream("charging_sessions"), self.sessions, every
                )
            case "hourly_charging":
                return self.hours.follow(read_stream("charging_sessions"), every)
            case "station_utilization":
                stations = self.lake.layer(SILVER)["stations"]
                return self.utilization.follow(
                    read_stream("charging_sessions"), stations, every
                )
        raise ValueError(
            f"Unknown stream {name!r}; use one of {', '.join(STREAM_NAMES)}"
        )

    def tables(self) -> Tables:
        """Return each stream's table as of its last completed batch, plus the rejected records."""
        readers = {
            "session_files": self.session_files.read,
            "rejected_lines": self.session_files.rejects,
            "latest_customers": self.customers.read,
            "customers_without_id": self.customers.rejects,
            "latest_sessions": self.sessions.read,
            "sessions_without_id": self.sessions.rejects,
            "hourly_charging": self.hours.read,
            "station_utilization": self.utilization.read,
        }
        return LazyTables(readers, lambda name: readers[name]())
