"""DataFrame transformations shared by the operators, designed to handle heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions.literals import lookup, named_column
from voltlake.llm.batches import limit_arrow_batch_bytes
from voltlake.runtime import estimate_size_bytes, materialize, repartition_if_few_files

MAX_HOT_KEYS = 10_000
MAX_CLASSES = 500
STRIPES_PER_TASK = 4


def select_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, ready for parallel Python processing."""
    doc_id = named_column(id_column)
    text = named_column(text_column).cast("string")
    return limit_arrow_batch_bytes(
        repartition_if_few_files(
            docs.select(doc_id.alias("doc_id"), text.alias("text"), *extra_columns)
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_column: str,
    how: str = "inner",
) -> DataFrame:
    """Null-safe join ``df`` to ``groups``, a materialized table with one row per ``join_key``.

    ``size_column`` in ``groups`` holds each key's row count. If ``groups`` is within the session's
    broadcast threshold, it is broadcast in full. Otherwise only the hot keys are broadcast: those
    with more than 1 / `MAX_HOT_KEYS` of all rows, so there are always fewer than `MAX_HOT_KEYS`.
    The remaining rows are shuffled and cannot be skewed.
    """

    def null_safe_join(left: DataFrame, right: DataFrame, join_type: str) -> DataFrame:
        return left.join(
            right, F.col(join_key).eqNullSafe(F.col("_group")), join_type
        ).drop("_group")

    groups = groups.withColumnRenamed(join_key, "_group")
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if estimate_size_bytes(groups) <= broadcast_threshold:
        return null_safe_join(df, F.broadcast(groups), how)
    total_rows = groups.agg(F.sum(size_column)).first()[0] or 0
    hot_keys = F.broadcast(
        groups.where(F.col(size_column) > max(1, total_rows // MAX_HOT_KEYS))
    )
    return null_safe_join(df, hot_keys, "inner").unionByName(
        null_safe_join(null_safe_join(df, hot_keys, "anti"), groups, how)
    )


def with_hash_stripes(df: DataFrame, hash_column: str) -> DataFrame:
    """Add a ``stripe`` for `with_running_total` over rows ordered by a 64-bit ``hash_column``."""
    stripe_bits = (
        STRIPES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    return df.withColumn("stripe", F.shiftright(hash_column, 64 - stripe_bits))


def with_range_stripes(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add the range partition id as a ``stripe`` for `with_running_total` over any sort order."""
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return materialize(partitioned.withColumn("stripe", F.spark_partition_id()))


def with_running_total(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the sum of ``weight`` over the preceding rows in each group.

    ``df`` must have a ``stripe`` column that is non-decreasing in the sort order. Each stripe is
    summed independently, starting from an extra row holding the total of the preceding stripes, so
    no task processes a whole group. ``df`` is read twice, so it should come from a materialized
    table or a shuffle.
    """
    stripe_totals = df.groupBy(group_column, "stripe").agg(
        F.sum(weight).alias("_weight")
    )
    cumulative_weight = F.sum("_weight").over(
        Window.partitionBy(group_column).orderBy("stripe")
    )
    stripe_offsets = stripe_totals.withColumns(
        {"_weight": cumulative_weight - F.col("_weight"), "_is_row": F.lit(False)}
    )
    preceding_window = (
        Window.partitionBy(group_column, "stripe")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumns({"_weight": weight, "_is_row": F.lit(True)})
        .unionByName(stripe_offsets, allowMissingColumns=True)
        .withColumn(output_column, F.sum("_weight").over(preceding_window))
        .where("_is_row")
        .drop("stripe", "_weight", "_is_row")
    )


def sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``label`` and ``text``, at least one per class.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped. Each class
    gets an equal quota, filled in order of a seeded hash of the ids. Duplicate ids are merged into
    one example with the maximum label and text.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    class_counts = dict(labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > min(MAX_CLASSES, max_rows):
        raise ValueError(f"More than {min(MAX_CLASSES, max_rows)} classes to learn")
    quota = max_rows // max(1, len(class_counts))
    # Pre-filter to slightly more than the quota, so only about max_rows ids are collected.
    fractions = {
        label: (1.1 * quota + 100) / count for label, count in class_counts.items()
    }
    hashed_labels = labels.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    candidates = (
        hashed_labels.where(
            F.col("draw") / 2.0**64 + 0.5 <= lookup(F.col("label"), fractions)
        )
        .groupBy("doc_id", "draw")
        .agg(F.max("label").alias("label"))
    )
    sorted_candidates = candidates.toArrow().sort_by("draw")
    rank_in_class = (
        sorted_candidates.select(["label"])
        .to_pandas()
        .groupby("label")
        .cumcount()
        .to_numpy()
    )
    sampled_labels = texts.sparkSession.createDataFrame(
        sorted_candidates.filter(rank_in_class < quota), candidates.schema
    )
    examples = texts.join(F.broadcast(sampled_labels.drop("draw")), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
