"""Tests for the DataFrame helpers shared by the operators."""

from collections import Counter

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, settings, collect_tuples
from voltlake.llm.frames import (
    skew_join_groups,
    with_range_stripes,
    with_running_total,
    sample_training_data,
)
from voltlake.runtime import materialize

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_partition_fraction(df) -> float:
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_tuples(df.select(F.spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_skew_join_keeps_hot_key_spread_across_partitions(spark):
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = skew_join_groups(
            df, materialize(df.groupBy("key").count()), "key", "count"
        )
        assert_rows_equal(
            joined_df.groupBy("count").count(), [(1, 20_000), (10_000, 10_000)]
        )
        assert max_partition_fraction(joined_df) < 0.2


def test_running_totals_for_skewed_group_are_exact_and_distributed(spark):
    df = spark.range(3000).withColumn("group", F.when(F.col("id") % 100 == 0, "rare"))
    totals, expected = Counter(), []
    for row_id, group in sorted(collect_tuples(df), key=lambda row: row[0]):
        expected.append((row_id, group, totals[group]))
        totals[group] += row_id
    with settings(spark, FORCE_SHUFFLE_CONF):
        result_df = with_running_total(
            with_range_stripes(df, ["id"]), "group", ["id"], F.col("id"), "before"
        )
        actual = collect_tuples(result_df.withColumn("task", F.spark_partition_id()))
    assert_rows_equal([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) < 0.5 * len(actual)


def test_training_sample_is_bounded_and_keeps_rare_classes(spark):
    rows = [(i, "text", "rare" if i < 3 else "common") for i in range(2000)] * 2
    docs = make_df(spark, "doc_id bigint, text string, label string", *rows)
    sample_df = sample_training_data(
        docs.drop("label"), docs.drop("text"), max_rows=40, seed=0
    )
    assert_rows_equal(sample_df.groupBy("label").count(), [("rare", 3), ("common", 20)])
