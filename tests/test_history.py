"""Tests for publishing, reading, restoring and promoting loads."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, collect_tuples
from voltlake.catalog import MissingTableError
from voltlake.history import loads, queries, republish
from voltlake.runtime import DATA_ERRORS
from voltlake.sources.feeds import FEEDS
from voltlake.storage.journal import utc_now


@pytest.fixture
def store(lake):
    return lake.bronze


def publish(store, price, branch="main"):
    sales_df = make_df(
        store.spark, FEEDS["sales"].schema, (1, 1, 1, "1/1/2024", price, "Cash")
    )
    store.publish({"sales": sales_df}, f"price {price}", branch)


def price(tables):
    return tables["sales"].first().sale_price


def test_reads_by_timestamp_or_branch(store):
    before_first_load = utc_now()
    publish(store, "1")
    after_first_load = utc_now()
    publish(store, "2", "dev")
    publish(store, "3")
    assert not store.tables(as_of=before_first_load)
    assert price(store.tables(as_of=after_first_load)) == "1"
    assert [price(store.tables(branch)) for branch in ("main", "dev", "new")] == [
        "3",
        "2",
        "3",
    ]

    audit_df = loads.load_audit(store.row_load_ids("sales"), store.log(), "sales")
    assert_rows_equal(
        audit_df.select("load_id", "parent_id", "is_current", "row_count"),
        [(1, None, False, 1), (2, None, True, 1), (3, 1, True, 1)],
    )


def test_publish_is_atomic_across_tables(spark, store):
    publish(store, "1")
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("stop")).cast("int").alias("id")
    )
    with pytest.raises(DATA_ERRORS):
        store.publish({"sales": spark.range(1), "stations": failing_df}, "half done")
    assert list(store.tables()) == ["sales"] and price(store.tables()) == "1"
    publish(store, "2")
    assert price(store.tables()) == "2"


def test_restore_preserves_load_history(store):
    publish(store, "1")
    publish(store, "2")
    republish.restore_load(store, "sales", 1)
    assert price(store.tables()) == "1"
    assert store.read_load("sales", 2).first().sale_price == "2"
    assert store.log().orderBy(F.desc("loaded_at")).first().message == "restore load 1"
    with pytest.raises(MissingTableError):
        republish.restore_load(store, "sales", 99)


def test_branch_is_promoted_only_if_checks_pass(store):
    publish(store, "1")
    publish(store, "-5", "bad")
    publish(store, "7", "good")
    assert not republish.promote_branch(store, "sales", "bad").scan.passed
    assert price(store.tables()) == "1"
    assert republish.promote_branch(store, "sales", "good").scan.passed
    assert price(store.tables()) == "7"


def test_time_travel_by_load_id(spark, folders):
    snapshot_df = queries.sales_as_of(spark, folders["awkward"], 9)
    assert sorted(collect_tuples(snapshot_df.select("load_id", "id"))) == [
        (9, 1),
        (9, 2),
    ]
    assert queries.sales_as_of(spark, folders["awkward"], 12).isEmpty()
