"""Monitor feeds for load volume anomalies and data freshness."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.calendar import seconds_between
from voltlake.functions.literals import timestamp_ntz_literal
from voltlake.history.loads import LOAD_ORDER
from voltlake.quality.metrics import Metric
from voltlake.quality.rules import at_most, evaluate_outcome

SECONDS_PER_HOUR = 3600
# Units: seconds since the latest row (freshness); standard deviations from the prior mean (volume).
FRESHNESS_THRESHOLDS = {
    "must": at_most(24 * SECONDS_PER_HOUR),
    "should": at_most(12 * SECONDS_PER_HOUR),
}
VOLUME_THRESHOLDS = {"must": at_most(3), "should": at_most(2)}


def freshness(df: DataFrame, column: str, now: datetime) -> DataFrame:
    """Return one row with the column's latest timestamp, its age in seconds, and the outcome."""
    age = seconds_between(F.col("newest"), timestamp_ntz_literal(now))
    return df.agg(F.max(column).cast("timestamp_ntz").alias("newest")).select(
        "newest",
        age.alias("age_seconds"),
        evaluate_outcome(age, **FRESHNESS_THRESHOLDS).alias("outcome"),
    )


def detect_volume_anomalies(loads: DataFrame) -> DataFrame:
    """Evaluate each load's ``row_count`` against prior loads of the same table and branch."""
    prior_loads_window = (
        Window.partitionBy("table_name", "branch")
        .orderBy(*LOAD_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    abs_deviation = F.abs(F.col("row_count") - F.col("earlier_mean"))
    return (
        loads.select(
            "load_id",
            "loaded_at",
            "row_count",
            F.avg("row_count").over(prior_loads_window).alias("earlier_mean"),
            F.stddev_samp("row_count").over(prior_loads_window).alias("earlier_stddev"),
        )
        .withColumn("deviations", F.try_divide(abs_deviation, "earlier_stddev"))
        .withColumn(
            "outcome", evaluate_outcome(_compute_anomaly_score(), **VOLUME_THRESHOLDS)
        )
    )


def latest_volume_deviations() -> Metric:
    """Compute the absolute z-score of the latest load's ``row_count`` in a load log."""

    def get_latest_value(value: Column) -> Column:
        return F.max_by(value, F.struct(*LOAD_ORDER))

    return Metric(
        "volume_deviations",
        ("row_count",),
        lambda: get_latest_value(F.col("deviations")),
        lambda loads, _: detect_volume_anomalies(loads),
        graded=lambda: F.coalesce(
            get_latest_value(_compute_anomaly_score()), F.lit(0.0)
        ),
    )


def _compute_anomaly_score() -> Column:
    """Return ``deviations``; if null, infinity when a constant row count changes, otherwise 0."""
    constant_count_changed = (F.col("earlier_stddev") == 0) & (
        F.col("row_count") != F.col("earlier_mean")
    )
    return F.coalesce(
        "deviations", F.when(constant_count_changed, math.inf).otherwise(0.0)
    )
