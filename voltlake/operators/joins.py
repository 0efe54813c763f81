"""Skew-resistant joins for tables in which one key accounts for many of the rows.

Adaptive query execution (AQE) splits a hot key only when both sides come directly from a shuffle,
and never on the right side of an outer join. It therefore misses the common case here: joining rows
to per-key aggregates. Use `lookup_join` for those, or `broadcast_if_small` if the aggregates are
small. AQE also misses many-to-many keys, where few input rows produce many output rows;
`skew_aware_join` handles those.
"""

import math
from collections.abc import Hashable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from voltlake.functions.literals import lookup
from voltlake.operators.ranking import grand_totals
from voltlake.runtime import broadcast_if_small, estimate_size_bytes

# Maps each hot key, which may be null, to its number of salt buckets.
HotKeys = Mapping[Hashable, int]

# A key column smaller than this cannot overload a task, so hot key detection is skipped.
HARMLESS_KEY_BYTES = 2 * 1024**2
MIN_HOT_KEY_ROWS = 10_000
MIN_HOT_KEY_PAIRS = 50_000
# With fewer rows than this on one side, a key's skew is driven by its row count on the other.
MAX_SAFE_FANOUT = 16
SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_PARTITION = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Return the keys that would each fill more than one shuffle partition, most frequent first.

    By definition there are fewer hot keys than partitions. They are estimated from a sample of the
    column, which affects only the join plan, never its result.
    """
    keys_df = df.select(key)
    if estimate_size_bytes(keys_df) <= HARMLESS_KEY_BYTES:
        return {}
    num_partitions = _get_shuffle_partitions(df)
    counts_df = (
        keys_df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(F.count("*").alias("seen"))
    )
    partitions_filled = (
        F.col("seen") * num_partitions / grand_totals(counts_df, "seen")["seen"]
    )
    hot_keys_df = (
        counts_df.filter(F.col("seen") >= MIN_HOT_KEY_ROWS * SAMPLE_FRACTION)
        .select(
            key, F.ceil(partitions_filled * SALT_BUCKETS_PER_PARTITION).alias("slices")
        )
        .filter(F.col("slices") > SALT_BUCKETS_PER_PARTITION)
    )
    return dict(hot_keys_df.orderBy(F.desc("slices")).take(num_partitions))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, skewed_keys: HotKeys
) -> DataFrame:
    """Left join to ``lookup_df``, which must have one row per key.

    Rows with hot keys use a broadcast join to avoid the shuffle. Every step is deterministic, so
    Spark can still push down filters and eliminate the join if no lookup column is used.
    """
    if not skewed_keys:
        return df.join(lookup_df, key, "left")
    is_hot = F.col(key).isin([value for value in skewed_keys if value is not None])
    cold_joined_df = df.filter(F.col(key).isNotNull() & ~is_hot).join(
        lookup_df, key, "left"
    )
    hot_or_null_df = df.filter(F.col(key).isNull() | is_hot)
    return cold_joined_df.unionByName(
        hot_or_null_df.join(F.broadcast(lookup_df.filter(is_hot)), key, "left")
    )


def skew_aware_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Detect keys that are hot on either side or have high fan-out, then run a `salted_join`."""
    hot_left = dict(hot_keys(left, key))
    hot_right = dict(hot_keys(right, key))
    max_tasks = SALT_BUCKETS_PER_PARTITION * _get_shuffle_partitions(left)
    high_fanout_keys = _find_high_fanout_keys(left, right, key)
    for value, left_rows, right_rows in high_fanout_keys:
        num_tasks = min(
            max_tasks, math.ceil(left_rows * right_rows / MIN_HOT_KEY_PAIRS)
        )
        # Equal bucket sizes on both sides minimize row replication.
        left_buckets = min(
            num_tasks, math.ceil(math.sqrt(num_tasks * left_rows / right_rows))
        )
        hot_left[value] = max(left_buckets, hot_left.get(value, 1))
        hot_right[value] = max(
            math.ceil(num_tasks / left_buckets), hot_right.get(value, 1)
        )
    return salted_join(
        left, right, key, how, hot_left, hot_right, deal_out=bool(high_fanout_keys)
    )


def _find_high_fanout_keys(left: DataFrame, right: DataFrame, key: str) -> list[Row]:
    """Return the highest fan-out keys with each side's row count, capped at the partition count."""

    def count_frequent_keys(df: DataFrame, name: str) -> DataFrame:
        counts_df = (
            df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name))
        )
        return counts_df.filter(F.col(name) >= MAX_SAFE_FANOUT)

    if count_frequent_keys(right, "right_rows").isEmpty():
        return []
    pair_count = F.col("left_rows").cast("double") * F.col("right_rows")
    joined_df = count_frequent_keys(left, "left_rows").join(
        count_frequent_keys(right, "right_rows"), key
    )
    return (
        joined_df.filter(pair_count > MIN_HOT_KEY_PAIRS)
        .orderBy(pair_count.desc())
        .take(_get_shuffle_partitions(left))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot_left: HotKeys,
    hot_right: HotKeys | None = None,
    deal_out: bool = False,
) -> DataFrame:
    """Run an 'inner' or 'left' join, salting hot keys to spread their rows across tasks.

    A hot key's rows are split into salt buckets, and the other side's matching rows are replicated
    for each bucket. Null keys never match, so they bypass the join if they are hot. With no other
    hot keys, this is a plain join. ``deal_out`` explicitly repartitions the salted inputs so that
    Spark does not process small inputs in a single task.
    """
    if None in hot_left:
        non_null_hot_left = {
            value: buckets for value, buckets in hot_left.items() if value is not None
        }
        has_key = F.col(key).isNotNull()
        joined_df = salted_join(
            left.filter(has_key),
            right,
            key,
            how,
            non_null_hot_left,
            hot_right,
            deal_out,
        )
        if how == "inner":
            return joined_df
        return joined_df.unionByName(left.filter(~has_key), allowMissingColumns=True)
    hot_right = {
        value: buckets
        for value, buckets in (hot_right or {}).items()
        if value is not None
    }
    if not hot_left and not hot_right:
        return left.join(right, key, how)
    right = right.filter(F.col(key).isNotNull()).withColumn("_is_match", F.lit(True))
    left, right = _add_salt(
        left, right, "_left_slice", _get_salt_bucket_count(F.col(key), hot_left)
    )
    right, left = _add_salt(
        right, left, "_right_slice", _get_salt_bucket_count(F.col(key), hot_right)
    )
    join_keys = [key, "_left_slice", "_right_slice"]
    if deal_out:
        left, right = (
            df.repartition(_get_shuffle_partitions(df), *join_keys)
            for df in (left, right)
        )
    # A key that is hot on the right always has matches, so drop replicas that hit an empty bucket.
    keep_row = F.col("_is_match") | (_get_salt_bucket_count(F.col(key), hot_right) == 1)
    return (
        left.join(right, join_keys, how)
        .filter(keep_row)
        .drop(*join_keys[1:], "_is_match")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_salt_bucket_count(key: Column, skewed_keys: HotKeys) -> Column:
    return F.when(key.isin(list(skewed_keys)), lookup(key, skewed_keys)).otherwise(1)


def _add_salt(
    skewed_df: DataFrame, other_df: DataFrame, name: str, num_buckets: Column
) -> tuple[DataFrame, DataFrame]:
    # Hashing the partition ID spreads even duplicate rows, and a retried task gets the same salts.
    salt = F.when(
        num_buckets > 1, F.pmod(F.hash("*", F.spark_partition_id()), num_buckets)
    )
    return (
        skewed_df.withColumn(name, salt.otherwise(0)),
        other_df.withColumn(name, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Join per-group aggregates back to their source rows using null-safe equality."""
    key_aliases = {key: f"_group_{index}" for index, key in enumerate(keys)}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(aggregates_df.withColumnsRenamed(key_aliases), conditions).drop(
        *key_aliases.values()
    )


def find_orphan_keys(
    df: DataFrame, column: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return non-null ``column`` values missing from ``parents[key]``, with counts in ``copies``.

    Both sides are reduced to one row per key before the join.
    """
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("copies"))
    )
    return counts_df.join(
        parents.select(F.col(key).alias(column)).distinct(), column, "anti"
    )


def find_orphan_rows(
    df: DataFrame, column: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return rows matching `find_orphan_keys`, broadcasting small key sets to avoid a shuffle."""
    orphan_keys_df = broadcast_if_small(
        find_orphan_keys(df, column, parents, key).select(column)
    )
    return df.join(orphan_keys_df, column, "semi").select(*df.columns)
