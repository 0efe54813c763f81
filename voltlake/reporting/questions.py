"""Recurring business reports over the gold tables.

Functions that take ``sales`` expect the ``enriched_sales`` table if it is persisted, and otherwise
the cheaper `voltlake.models.gold.build_weighted_sales`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.calendar import GRAINS
from voltlake.functions.variants import (
    allow_repeated_fields,
    json_elements,
    json_string,
    parse_json,
)
from voltlake.models.gold import NEEDS_ATTENTION
from voltlake.operators.ranking import grand_totals, get_top_rows
from voltlake.operators.timeseries import build_time_rollup
from voltlake.runtime import broadcast_if_small


def top_customers(lifetime_value: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by total spend."""
    top_df = get_top_rows(
        lifetime_value, n, "total_spent", ["customer_id", "first_name", "email"]
    )
    return top_df.select(
        "position", "customer_id", "first_name", "total_spent", "total_transactions"
    )


def top_vehicles(usage: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` catalog vehicles by total sales; several may share a model name."""
    top_df = get_top_rows(
        usage, n, "total_sales", ["vehicle_id", "model_name", "model_type", "year"]
    )
    return top_df.select("position", "model_name", "total_sales", "average_rating")


def top_stations(utilization: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` stations by session count."""
    tiebreakers = ["station_id", "city", "country", "station_type"]
    return get_top_rows(utilization, n, "total_sessions", tiebreakers).select(
        "position", "station_id", "city", "total_sessions", "total_energy_consumed"
    )


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    weight = F.col("copies") if "copies" in sales.columns else F.lit(1)
    return sales.groupBy(*keys).agg(
        F.sum(weight).alias("sale_count"),
        F.sum(F.col("sale_price") * weight).alias("total_sales"),
        F.sum(F.when(F.col("sale_price").isNotNull(), weight)).alias("priced"),
    )


def sales_by_payment_method(sales: DataFrame) -> DataFrame:
    """Return sale count, revenue and mean price per payment method, plus the overall mean price."""
    method_totals = _aggregate_sales(sales, "payment_method")
    # Request all three sums so the subquery can reuse the main query's shuffle exchange.
    overall_totals = grand_totals(method_totals, "sale_count", "total_sales", "priced")
    return method_totals.withColumn("overall", overall_totals).select(
        "payment_method",
        "sale_count",
        "total_sales",
        F.try_divide("total_sales", "priced").alias("average_price"),
        F.try_divide("overall.total_sales", "overall.priced").alias(
            "overall_average_price"
        ),
    )


def sales_by_vehicle_model(sales: DataFrame) -> DataFrame:
    """Return sale count and revenue per model; unknown vehicles are grouped under a null model."""
    model_totals = _aggregate_sales(sales, "vehicle_model")
    return model_totals.select(
        "vehicle_model", "sale_count", F.col("total_sales").alias("revenue")
    )


def price_vs_rating(sales: DataFrame, usage: DataFrame) -> DataFrame:
    """Return scatter plot data for the ``sales_with_ratings`` view, with row counts in ``points``.

    The view repeats each sale for every catalog vehicle of its model. Multiplying the sale count
    by the vehicle count gives the same result without the join fan-out.
    """
    sales_by_price = _aggregate_sales(sales, "vehicle_model", "sale_price")
    model_stats = usage.groupBy(F.col("model_name").alias("vehicle_model")).agg(
        F.max("average_rating").alias("average_rating"), F.count("*").alias("vehicles")
    )
    point_count = F.col("sale_count") * F.col("vehicles")
    return (
        sales_by_price.join(broadcast_if_small(model_stats), "vehicle_model")
        .dropna(subset=["sale_price", "average_rating"])
        .select(
            "vehicle_model", "sale_price", "average_rating", point_count.alias("points")
        )
    )


def vehicles_by_year(health: DataFrame) -> DataFrame:
    """Count readings and distinct vehicles per manufacturing year."""
    return health.groupBy("manufacturing_year").agg(
        F.count("*").alias("readings"),
        F.count_distinct("vehicle_id").alias("vehicle_count"),
    )


def vehicles_needing_attention(health: DataFrame) -> DataFrame:
    """Return the health readings flagged for maintenance."""
    return health.filter(F.col("health_status") == NEEDS_ATTENTION).drop(
        "health_status"
    )


def common_health_issues(health: DataFrame, field: str = "type") -> DataFrame:
    """Count alerts and distinct affected vehicles per alert type.

    An alert is an object with a string ``field`` in a reading's JSON array of alerts. Malformed
    JSON and non-array values yield no alerts.
    """
    allow_repeated_fields(health.sparkSession)
    alert_types = F.transform(
        json_elements(parse_json(F.col("alerts"))),
        lambda alert: json_string(F.try_variant_get(alert, f"$['{field}']", "variant")),
    )
    return (
        # Most readings contain no JSON object, so filter them out before parsing.
        health.filter(F.col("alerts").contains("{"))
        .select("vehicle_id", F.explode(alert_types).alias("alert_type"))
        .filter(F.col("alert_type").isNotNull())
        .groupBy("alert_type")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
        )
    )


def sessions_by_time_grain(
    sessions: DataFrame, grains: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Roll up session count, total energy and mean duration by start time at each grain."""
    rollup_df = build_time_rollup(
        sessions,
        "start_time",
        grains,
        sessions=F.count("*"),
        total_energy=F.sum("energy_consumed_kwh"),
        total_duration=F.sum(F.col("session_duration").cast("double")),
        timed_sessions=F.count("session_duration"),
    )
    average_duration = F.try_divide("total_duration", "timed_sessions").alias(
        "average_duration"
    )
    return rollup_df.select(
        "grain", "bucket", "sessions", "total_energy", average_duration
    )
