"""Tests for exactly-once stream processing across restarts. Malformed lines are synthetic."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.datasets import SCHEMAS, Datasets
from voltlake.lake import SILVER, STREAMED
from voltlake.models.gold import charging_station_utilization
from voltlake.plans.streams import Streams
from voltlake.storage import filesystem
from voltlake.streaming.batches import read_parquet_stream, write_batches
from voltlake.streaming.ingest import merge_changes

EARLY = datetime(2023, 1, 1, 2)
LATE = datetime(2024, 3, 10, 2)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


def run_stream_from_checkpoint(lake, name, source):
    """Run a stream from its checkpoint to completion, simulating an application restart."""
    Streams(lake).start(name, str(source)).awaitTermination()
    return Streams(lake).tables()[name]


def append_sessions(spark, path, *sessions):
    rows = [
        (session_id, 1, 5, energy, 1.0, None, start, end)
        for session_id, energy, start, end in sessions
    ]
    make_df(spark, SCHEMAS["charging_sessions"], *rows).coalesce(1).write.parquet(
        path, "append"
    )


def test_each_file_is_loaded_once(lake, tmp_path):
    feed_dir = tmp_path / "charging_sessions"
    feed_dir.mkdir()

    def run_stream():
        return sorted(
            collect_tuples(
                run_stream_from_checkpoint(lake, "session_files", tmp_path).select(
                    "id", "cost"
                )
            )
        )

    (feed_dir / "a.jsonl").write_bytes(b'{"ID": 1, "cost": "2"}\r\n\r\n{"id": 2, "co')
    assert run_stream() == run_stream() == [(1, None)]
    (feed_dir / "b.jsonl").write_text('{"id": 3, "cost": 4, "more": 1}\n' * 2)
    assert run_stream() == [(1, None), (3, 4.0), (3, 4.0)]
    rejects = Streams(lake).tables()["rejected_lines"]
    assert_rows_equal(
        rejects["file_name", "record"], [("charging_sessions/a.jsonl", '{"id": 2, "co')]
    )


def test_batch_replay_after_crash_is_idempotent(spark, lake, landing):
    table = lake.table(STREAMED, "sessions")
    append_sessions(spark, landing, (1, 1.0, EARLY, None))
    append_sessions(spark, landing, (2, 1.0, EARLY, None))
    stream = read_parquet_stream(
        spark, landing, SCHEMAS["charging_sessions"], max_bytes_per_batch=1
    )

    def write_then_crash(batch_df, label):
        table.append(batch_df, label)
        raise OSError("lost before the progress was saved")

    with pytest.raises(StreamingQueryException):
        write_batches(stream, table.path, write_then_crash).awaitTermination()
    assert table.read().count() == 1
    write_batches(stream, table.path, table.append).awaitTermination()
    assert_rows_equal(table.read().select("id"), [(1,), (2,)])


def test_late_update_does_not_overwrite_newer_version(spark, lake, landing):
    for batch in (
        [(1, 1.0, EARLY, LATE), (2, 1.0, EARLY, None)],
        [(1, 9.0, EARLY, EARLY)],
    ):
        append_sessions(spark, landing, *batch, (None, 0.0, None, None))
        latest_df = run_stream_from_checkpoint(lake, "latest_sessions", landing)
    assert_rows_equal(latest_df.select("id", "end_time"), [(1, LATE), (2, None)])
    assert Streams(lake).tables()["sessions_without_id"].count() == 2


def test_customer_updates_break_timestamp_ties_by_change_id(spark, lake, landing):
    for change_id, tier in ((2, None), (1, "gold")):
        change = (change_id, 7, *[None] * 8, tier, EARLY, LATE)
        make_df(spark, SCHEMAS["customer_updates"], change).write.parquet(
            landing, "append"
        )
        latest_df = run_stream_from_checkpoint(lake, "latest_customers", landing)
    assert_rows_equal(
        latest_df.select("id", "change_id", "loyalty_tier"), [(7, 2, None)]
    )


def test_session_over_a_year_late_updates_hourly_aggregate(spark, lake, landing):
    append_sessions(
        spark,
        landing,
        (1, None, EARLY, None),
        (2, 2.0, LATE, None),
        (3, 2.0, None, None),
    )
    latest_row = (LATE, 1, 2.0, None)
    assert_rows_equal(
        run_stream_from_checkpoint(lake, "hourly_charging", landing),
        [(EARLY, 1, None, None), latest_row],
    )
    append_sessions(spark, landing, (4, 3.0, EARLY.replace(minute=59), None))
    assert_rows_equal(
        run_stream_from_checkpoint(lake, "hourly_charging", landing),
        [(EARLY, 2, 3.0, None), latest_row],
    )


def test_running_stream_processes_new_files(spark, lake, landing):
    append_sessions(spark, landing, (1, 1.0, EARLY, None))
    streams = Streams(lake)
    query = streams.start("hourly_charging", landing, every="1 second")
    try:
        query.processAllAvailable()
        append_sessions(spark, landing, (2, 2.0, EARLY, None))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(streams.tables()["hourly_charging"], [(EARLY, 2, 3.0, None)])


def test_streamed_utilization_matches_gold_after_each_batch(
    spark, folders, lake, landing
):
    silver = Datasets(spark, folders["awkward"]).silver
    stations = lake.table(SILVER, "stations").replace(silver["stations"])
    for batch_id in range(4):
        sessions = silver["charging_sessions"].filter(f"pmod(hash(*), 4) = {batch_id}")
        sessions.write.parquet(landing, "append")
        run_stream_from_checkpoint(lake, "station_utilization", landing)
        expected = charging_station_utilization(stations, spark.read.parquet(landing))
        assert_rows_equal(
            lake.table(STREAMED, "station_utilization").read(), collect_tuples(expected)
        )


def test_running_stream_does_not_relist_previous_batches(
    spark, lake, landing, monkeypatch
):
    for session_id in range(4):
        append_sessions(spark, landing, (session_id, 1.0, EARLY, None))
    list_names_spy = Mock(wraps=filesystem.list_names)
    monkeypatch.setattr(filesystem, "list_names", list_names_spy)
    stream = read_parquet_stream(
        spark, landing, SCHEMAS["charging_sessions"], max_bytes_per_batch=1
    )
    query = merge_changes(stream, Streams(lake).sessions)
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    assert [call.args[1].rpartition("/")[2] for call in list_names_spy.mock_calls] == [
        "rows",
        "rejects",
    ]
    assert Streams(lake).sessions.read().count() == 4
