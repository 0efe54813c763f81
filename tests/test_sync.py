"""Tests for sync modes across restarts and retries."""

from datetime import datetime

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.lake import SYNCED
from voltlake.reporting.adhoc import run_query
from voltlake.sync import modes
from voltlake.sync.keyed import KeyedTable


def test_cursor_persists_between_syncs(spark, lake):
    def sync(*cursors):
        df = make_df(spark, "cursor int", *((cursor,) for cursor in cursors))
        return modes.append_incremental(lake.table(SYNCED, "t"), df, "cursor")

    assert sync(None) == (1, 0)
    assert sync(None, 1, 5) == (3, 0)
    assert sync(None, 1, 5) == (0, 3)
    assert sync() == (0, 0)
    assert sync(4, 5, 6, 6) == (2, 2)
    assert_rows_equal(
        lake.table(SYNCED, "t").read(), [(None,), (None,), (1,), (5,), (6,), (6,)]
    )


def test_source_is_read_once_for_all_sync_batches(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, micros) for micros in (0, 5, 250_000, 500_000)
    ]
    source_df = make_df(
        spark, "id int, extracted_at timestamp_ntz", *enumerate(timestamps)
    )
    sync_batches = modes.iter_sync_batches(
        source_df.mapInArrow(count_rows, source_df.schema)
    )
    assert [collect_tuples(df) for _, df in sync_batches] == [
        [row] for row in enumerate(timestamps)
    ]
    assert rows_read.value == len(timestamps)


def test_reading_upserted_table_by_name_applies_all_merges(spark, lake):
    table = KeyedTable(spark, lake.path(SYNCED, "customers"), "id", ["version"])
    for version in (1, 2):
        table.merge(
            make_df(spark, "id int, version int", (7, version)), f"sync-{version}"
        )
        assert_rows_equal(lake.layer(SYNCED)["customers"], [(7, version)])
        assert_rows_equal(
            run_query(spark, lake.tables(), "FROM synced_customers"), [(7, version)]
        )


def test_append_loads_skips_existing_loads(spark, lake):
    loaded_at = datetime(2024, 3, 10, 2, 30)
    history = make_df(spark, "load_id int, id int", (1, 7), (2, 7), (3, 7))
    loads = make_df(
        spark, "load_id int, loaded_at timestamp_ntz", (1, loaded_at), (2, loaded_at)
    )
    table = lake.table(SYNCED, "audit")
    modes.append_loads(table, history, loads.limit(1))
    initial_parts = table.current_parts()
    assert_rows_equal(
        modes.append_loads(table, history, loads),
        [(1, 7, loaded_at), (2, 7, loaded_at)],
    )
    assert table.current_parts()[:1] == initial_parts


def test_merge_is_idempotent_for_rows_and_rejects(spark, tmp_path):
    schema = "id int, version int"
    table = KeyedTable(spark, str(tmp_path), "id", ["version"])
    table.start_with(make_df(spark, schema, (1, None), (1, None), (None, None)))
    for _ in range(2):
        table.merge(make_df(spark, schema, (1, 2), (None, 3)), "first")
    table.merge(make_df(spark, schema, (1, 1)), "late")
    assert_rows_equal(table.read(), [(1, 2), (None, None)])
    assert_rows_equal(table.rejects(), [(None, 3)])


def test_merge_keeps_latest_version_regardless_of_batch_size(spark, tmp_path):
    def make_batch(key_count, version):
        return spark.range(key_count).selectExpr(
            "id", f"{version} AS version", "xxhash64(id) AS filler"
        )

    table = KeyedTable(spark, str(tmp_path), "id", ["version"])
    table.merge(make_batch(20_000, 1), "large")
    table.merge(make_batch(2, 3), "small")
    assert_rows_equal(table.read().groupBy("version").count(), [(1, 19_998), (3, 2)])
    table.merge(make_batch(15_000, 2), "large-and-late")
    assert_rows_equal(
        table.read().groupBy("version").count(), [(1, 5_000), (2, 14_998), (3, 2)]
    )


def test_backfill_reports_column_drops_and_type_changes_without_applying_them(spark):
    target_df = make_df(
        spark, "id int, phone string, age int", (1, "p", 30), (2, "q", 40)
    )
    updates_df = make_df(
        spark,
        "id int, age string, tier string, at int",
        (1, "x", "old", 1),
        (1, "y", "new", 2),
    )
    backfill = modes.backfill_new_columns(target_df, updates_df, "id", ["at"], ["at"])
    assert backfill.changes == (["tier"], ["phone"], ["age"])
    assert_rows_equal(backfill.rows, [(1, "p", 30, "new"), (2, "q", 40, None)])
    rerun = modes.backfill_new_columns(backfill.rows, updates_df, "id", ["at"], ["at"])
    assert_rows_equal(rerun.rows, collect_tuples(backfill.rows))
