"""Tests for tables, merged tables, journals and scratch directories."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.catalog import MissingTableError
from voltlake.operators.changes import add_up
from voltlake.runtime import DATA_ERRORS, materialize, create_scratch_dir
from voltlake.storage.journal import Journal, utc_now
from voltlake.storage.merged import MergedTable
from voltlake.storage.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_replace_can_read_from_target_table(spark, table):
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(table.read().select((F.col("id") * 10).alias("id")))
    assert_rows_equal(table.read(), [(0,), (10,), (20,)])


def test_time_travel_reads_earlier_version(spark, table):
    table.replace(spark.range(1))
    snapshot_time = utc_now()
    table.replace(spark.range(5))
    assert_rows_equal(table.read(as_of=snapshot_time), [(0,)])


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(DATA_ERRORS):
        table.replace(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()), "retry"
        )
    assert_rows_equal(table.read(), [(0,)])
    assert not table.has("retry")


def test_table_without_success_marker_is_treated_as_missing(spark, table):
    table.replace(spark.range(1))
    part_dir = Path(table.current_parts()[0].path)
    (part_dir / "_SUCCESS").unlink()
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_labelled_append_is_idempotent(spark, table):
    for label in ("first", "first", None):
        table.append(spark.range(1), label)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_create_fails_if_table_exists(spark, table):
    table.create(spark.range(1))
    with pytest.raises(FileExistsError):
        table.create(spark.range(2))


def test_large_merged_table_defers_compaction_of_small_batches(spark, table):
    totals = MergedTable(table, partial(add_up, keys=["id"]), max_waiting=2)
    totals.merge(
        spark.range(50_000).withColumn("total", F.lit(1).cast("bigint")), "start"
    )
    batch_df = make_df(spark, "id bigint, total bigint", (7, 10))

    def merge_batch(label):
        totals.merge(batch_df, label)
        return [part.label for part in table.current_parts()], collect_tuples(
            totals.read().filter("id = 7")
        )

    assert merge_batch("a") == merge_batch("a") == (["start", "a"], [(7, 11)])
    assert merge_batch("b") == (["start", "a", "b"], [(7, 21)])
    assert merge_batch("c") == merge_batch("a") == (["c"], [(7, 31)])


def test_journal_entries_round_trip(spark, tmp_path):
    journal = Journal(
        spark, str(tmp_path / "journal"), "at timestamp_ntz, note string, x double"
    )
    assert journal.read().isEmpty()
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    journal.append([{"at": timestamp, "note": "é\n", "x": float("inf")}, {}])
    assert_rows_equal(
        journal.read(), [(timestamp, "é\n", float("inf")), (None, None, None)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(root.removeprefix("file:") in file for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "stage")
