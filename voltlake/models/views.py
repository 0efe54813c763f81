"""Views that combine gold tables for charts and ad hoc analysis."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.numeric import safe_ratio
from voltlake.models.model import Model
from voltlake.operators.joins import skew_aware_join
from voltlake.runtime import broadcast_if_small


def customer_vehicle_insights(
    lifetime_value: DataFrame, segmentation: DataFrame
) -> DataFrame:
    """Join each customer's spend with their region and purchased models."""
    # Keep email because it distinguishes rows with the same id, which helps split skewed keys.
    preferences = segmentation.select(
        "customer_id", "email", "state", "country", "preferred_models"
    )
    return skew_aware_join(lifetime_value, preferences, "customer_id", "inner").select(
        "customer_id",
        "first_name",
        "total_spent",
        "total_transactions",
        "state",
        "country",
        "preferred_models",
    )


def sales_with_ratings(
    enriched_sales: DataFrame, usage: DataFrame, per_model: bool = False
) -> DataFrame:
    """Join each sale to the rating and sales metrics for its vehicle model.

    Many catalog vehicles share a model name, so each sale fans out to one row per matching vehicle.
    With ``per_model``, the metrics are aggregated by model first, so each sale appears once.
    """
    metrics = usage.select(
        F.col("model_name").alias("vehicle_model"),
        "average_rating",
        F.col("total_sales").alias("model_total_sales"),
    )
    if per_model:
        metrics = metrics.groupBy("vehicle_model").agg(
            F.max("average_rating").alias("average_rating"),
            F.sum("model_total_sales").alias("model_total_sales"),
        )
    return enriched_sales.join(
        broadcast_if_small(metrics), "vehicle_model", "left"
    ).select(
        "sale_id",
        "sale_date",
        "sale_price",
        "vehicle_model",
        "customer_name",
        "average_rating",
        "model_total_sales",
    )


def station_performance(utilization: DataFrame) -> DataFrame:
    """Compute average energy per session for stations with at least one session."""
    energy_per_session = safe_ratio(
        F.col("total_energy_consumed"), F.col("total_sessions")
    )
    return utilization.filter(F.col("total_sessions") > 0).select(
        "city",
        "country",
        "station_type",
        "total_sessions",
        "total_energy_consumed",
        "average_duration",
        energy_per_session.alias("avg_energy_per_session"),
    )


VIEWS = {
    "customer_vehicle_insights": Model(
        customer_vehicle_insights, ("customer_lifetime_value", "customer_segmentation")
    ),
    "sales_with_ratings": Model(
        sales_with_ratings, ("enriched_sales", "vehicle_usage")
    ),
    "sales_with_model_ratings": Model(
        partial(sales_with_ratings, per_model=True), ("enriched_sales", "vehicle_usage")
    ),
    "station_performance": Model(
        station_performance, ("charging_station_utilization",)
    ),
}
