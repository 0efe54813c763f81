"""Aggregate rows into time buckets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.calendar import truncate_time
from voltlake.operators.joins import union_all

HIGH_CARDINALITY_GRAINS = ("PT1S", "PT1M")


def build_time_series(
    df: DataFrame, time: str, grain: str | None, **metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` per ``bucket`` at ``grain``, or per raw timestamp if it is None.

    Rows with a null timestamp are excluded.
    """
    return _aggregate(df.filter(F.col(time).isNotNull()), time, grain, metrics)


def _aggregate(
    df: DataFrame, time: str, grain: str | None, metrics: Mapping[str, Column]
) -> DataFrame:
    bucket = truncate_time(F.col(time), grain) if grain else F.col(time)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.groupBy(bucket.alias("bucket")).agg(*agg_exprs)


def build_time_rollup(
    df: DataFrame, time: str, grains: Sequence[str], **metrics: Column
) -> DataFrame:
    """Compute counts and sums per ``grain`` and ``bucket`` for several grains in one scan.

    Only the finest grain is aggregated from the input rows; coarser grains are rolled up from finer
    buckets. The two high-cardinality series can be nearly as large as the input, so they are never
    exploded by grain.
    """
    df = df.filter(F.col(time).isNotNull())
    rollup_sums = {name: F.sum(name) for name in metrics}
    series_dfs = []
    for grain in (grain for grain in HIGH_CARDINALITY_GRAINS if grain in grains):
        df = _aggregate(df, time, grain, metrics)
        series_dfs.append(df.select(F.lit(grain).alias("grain"), "*"))
        time, metrics = "bucket", rollup_sums

    coarse_buckets = [
        F.struct(
            F.lit(grain).alias("grain"),
            truncate_time(F.col("bucket"), grain).alias("bucket"),
        )
        for grain in grains
        if grain not in HIGH_CARDINALITY_GRAINS
    ]
    if coarse_buckets:
        series_dfs.append(
            _aggregate(df, time, "PT1H", metrics)
            .select(F.inline(F.array(*coarse_buckets)), *rollup_sums)
            .groupBy("grain", "bucket")
            .agg(*(total.alias(name) for name, total in rollup_sums.items()))
        )
    return union_all(series_dfs)
