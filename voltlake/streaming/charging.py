"""Incremental charging aggregates over the session stream, without rereading past sessions.

Both tables store additive counts and sums. Each batch adds its partial aggregates to the affected
keys, so late-arriving sessions update their hour or station normally, with no in-memory state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.models.gold import (
    aggregate_session_totals,
    compute_utilization_from_totals,
)
from voltlake.operators.changes import add_up
from voltlake.operators.timeseries import build_time_series
from voltlake.storage.merged import MergedTable
from voltlake.storage.table import Table
from voltlake.streaming.batches import write_batches


def _running_totals_table(spark: SparkSession, path: str, key: str) -> MergedTable:
    # Use a subdirectory so that unmerged partial aggregates are not mistaken for a regular table.
    return MergedTable(Table(spark, f"{path}/totals"), partial(add_up, keys=[key]))


class HourlyCharging:
    """Session count, total energy and total cost by session start hour."""

    def __init__(self, spark: SparkSession, path: str):
        self._totals = _running_totals_table(spark, path, "hour_start")

    def follow(
        self, sessions_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges sessions into the hourly totals."""
        totals = self._totals.exclusive()

        def merge_batch(batch_df: DataFrame, label: str) -> None:
            hourly_df = build_time_series(
                batch_df,
                "start_time",
                "PT1H",
                sessions=F.count("*"),
                total_energy=F.sum("energy_consumed_kwh"),
                total_cost=F.sum("cost"),
            )
            totals.merge(hourly_df.withColumnRenamed("bucket", "hour_start"), label)

        return write_batches(sessions_df, totals.table.path, merge_batch, every)

    def read(self) -> DataFrame:
        """Read the hourly totals as of the last committed batch."""
        return self._totals.read()


class StationUtilization:
    """The gold table ``charging_station_utilization``, written to ``path`` after every batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)
        self._totals = _running_totals_table(spark, path, "station_id")

    def follow(
        self, sessions_df: DataFrame, stations_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates station utilization from sessions.

        Totals are also kept for unknown stations. If a station appears in ``stations_df`` after a
        restart, the next batch's output includes all of its earlier sessions.
        """
        table = self._table.exclusive()
        totals = self._totals.exclusive()

        def merge_batch(batch_df: DataFrame, label: str) -> None:
            totals.merge(aggregate_session_totals(batch_df), label)
            if not table.has(label):
                table.replace(
                    compute_utilization_from_totals(stations_df, totals.read()), label
                )

        return write_batches(sessions_df, totals.table.path, merge_batch, every)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read()
