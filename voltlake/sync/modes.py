"""Sync modes for loading extracted data into a target table."""

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voltlake.functions.literals import timestamp_ntz_literal
from voltlake.history.loads import LOAD_ORDER, read_at_load
from voltlake.operators.changes import SchemaDiff, compare_schemas, newest
from voltlake.operators.joins import hot_keys, lookup_join
from voltlake.runtime import create_scratch_dir
from voltlake.storage import filesystem
from voltlake.storage.table import Table

log = logging.getLogger(__name__)


class IncrementalSyncResult(NamedTuple):
    """Counts of rows appended and skipped by an incremental sync."""

    appended: int
    passed_over: int


class BackfillResult(NamedTuple):
    """The backfilled rows and the full diff between the target and source schemas."""

    rows: DataFrame
    changes: SchemaDiff


def iter_sync_batches(
    source_df: DataFrame, time: str = "extracted_at"
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a deterministic label and a DataFrame for each sync timestamp, oldest first.

    The input is scanned once and staged in one partition per sync, regardless of the sync count.
    """
    spark = source_df.sparkSession
    staging_dir = f"{create_scratch_dir(spark, 'syncs')}/rows"
    sync_time = F.translate(F.col(time).cast("string"), " -:", "T")
    source_df.withColumn("sync_time", sync_time).write.partitionBy("sync_time").parquet(
        staging_dir
    )
    for partition_name in filesystem.list_names(spark, staging_dir):
        synced_at = datetime.fromisoformat(partition_name.partition("=")[2])
        batch_df = spark.read.schema(source_df.schema).parquet(
            f"{staging_dir}/{partition_name}"
        )
        yield f"sync-{synced_at:%Y%m%dT%H%M%S.%f}", batch_df


def append_loads(table: Table, history_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Append each logged load with its ``loaded_at``, oldest first, and return the full table.

    Loads already appended by an earlier run are skipped.
    """
    for load in loads_df.orderBy(*LOAD_ORDER).collect():
        snapshot_df = read_at_load(history_df, load.load_id)
        timestamped_df = snapshot_df.withColumn(
            "loaded_at", timestamp_ntz_literal(load.loaded_at)
        )
        table.append(timestamped_df, f"load-{load.load_id}")
    return table.read(StructType([*history_df.schema, loads_df.schema["loaded_at"]]))


def append_incremental(
    table: Table, batch_df: DataFrame, cursor_col: str
) -> IncrementalSyncResult:
    """Append rows whose ``cursor_col`` exceeds the high-water mark, or all rows if there is none.

    The high-water mark is read from the table itself, so a failure cannot leave them out of sync.
    """
    high_water_mark = _get_stored_cursor(table, batch_df.schema[cursor_col])
    is_new = (
        F.lit(True) if high_water_mark is None else F.col(cursor_col) > high_water_mark
    )
    metrics = Observation()
    table.append(
        batch_df.withColumn("_is_new", is_new)
        .observe(metrics, F.count("*").alias("all"), F.count_if("_is_new").alias("new"))
        .filter("_is_new")
        .drop("_is_new")
    )
    result = IncrementalSyncResult(
        metrics.get["new"], metrics.get["all"] - metrics.get["new"]
    )
    log.info("%s: appended %d rows and passed over %d", table.path, *result)
    return result


def _get_stored_cursor(table: Table, cursor_field: StructField) -> Column | None:
    # Cursors increase across appends, so the latest part with a non-null cursor holds the maximum.
    for part in reversed(table.current_parts()):
        cursor_df = table.read_parts([part], StructType([cursor_field])).dropna()
        if not cursor_df.isEmpty():
            return cursor_df.agg(F.max(cursor_field.name)).scalar()
    return None


def backfill_new_columns(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    sync_columns: Sequence[str] = (),
) -> BackfillResult:
    """Add columns found only in ``updates_df``, backfilled from the latest update per key.

    Existing rows and columns are unchanged: column removals and type changes are reported but not
    applied. ``sync_columns`` hold sync metadata and are excluded from the source schema.
    """
    schema_diff = compare_schemas(target_df, updates_df.drop(*sync_columns))
    if schema_diff.removed or schema_diff.retyped:
        log.warning(
            "Not applied: removed %s, retyped %s",
            schema_diff.removed,
            schema_diff.retyped,
        )
    if not schema_diff.added:
        return BackfillResult(target_df, schema_diff)
    candidates_df = updates_df.select(
        *dict.fromkeys([key, *order_cols, *schema_diff.added])
    )
    latest_df = newest(candidates_df, [key], order_cols).select(key, *schema_diff.added)
    backfilled_df = lookup_join(target_df, latest_df, key, hot_keys(target_df, key))
    return BackfillResult(
        backfilled_df.select(*target_df.columns, *schema_diff.added), schema_diff
    )
