"""Gold layer: business tables built from silver.

The summary tables have join-then-aggregate semantics with no deduplication: if a customer appears
twice, each of their sales counts twice. The implementation aggregates before joining. Each side is
reduced to one row per key, and the totals are multiplied by the dimension's duplicate count. This
pre-aggregates hot keys before any shuffle and avoids join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.text import concat_text, concat_distinct
from voltlake.models.model import Model
from voltlake.operators.joins import skew_aware_join, hot_keys, lookup_join
from voltlake.runtime import broadcast_if_small

HEALTHY = "Healthy"
NEEDS_ATTENTION = "Needs Attention"
# Alert text of up to this many characters, such as '[]' or 'none', counts as no alert.
MAX_HEALTHY_ALERTS_LENGTH = 10


def _listed(table: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Group by id (renamed to ``key``) and attributes, with the row count in ``listings``."""
    return table.groupBy(F.col("id").alias(key), *attributes).agg(
        F.count("*").alias("listings")
    )


def _join_dimension_totals(
    totals: DataFrame, table: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Left join the deduplicated dimension rows from `_listed` to ``totals`` on ``key``."""
    return lookup_join(
        _listed(table, key, *attributes), totals, key, hot_keys(table, "id")
    )


def _scale_count_by_duplicates(name: str) -> Column:
    return (F.coalesce(name, F.lit(0)) * F.col("listings")).alias(name)


def _scale_sum_by_duplicates(name: str) -> Column:
    return (F.col(name) * F.col("listings")).alias(name)


def _build_model_name_lookup(vehicles: DataFrame) -> DataFrame:
    return broadcast_if_small(
        vehicles.select(F.col("id").alias("vehicle_id"), "model_name")
    )


def customers_gold(customers: DataFrame) -> DataFrame:
    """Return customers with an uppercase country code and a 'city, state' location."""
    return customers.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "email",
        "city",
        "state",
        "country",
        F.upper("country").alias("country_code"),
        concat_text(F.col("city"), F.lit(", "), F.col("state")).alias("location"),
    )


def customer_lifetime_value(
    customers: DataFrame, sales: DataFrame, **more: Column
) -> DataFrame:
    """Compute total spend, transaction count and average transaction value per customer.

    Customers with no sales get a count of 0 and a null total and average. ``more`` specifies
    additional per-customer sales aggregates to compute in the same pass.
    """
    sales_totals = sales.groupBy("customer_id").agg(
        F.sum("sale_price").alias("total_spent"),
        F.count("id").alias("total_transactions"),
        F.avg("sale_price").alias("average_transaction_value"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    )
    return _join_dimension_totals(
        sales_totals, customers, "customer_id", "first_name", "email"
    ).select(
        "customer_id",
        "first_name",
        "email",
        _scale_sum_by_duplicates("total_spent"),
        _scale_count_by_duplicates("total_transactions"),
        "average_transaction_value",
        *more,
    )


def customer_segmentation(
    customers: DataFrame, sales: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return each customer's location, purchase count, average price and purchased models."""
    attributes = ("first_name", "email", "city", "state", "country")
    purchase_totals = (
        sales.join(_build_model_name_lookup(vehicles), "vehicle_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("id").alias("total_purchases"),
            F.avg("sale_price").alias("average_purchase_value"),
            concat_distinct(F.col("model_name")).alias("preferred_models"),
        )
    )
    return _join_dimension_totals(
        purchase_totals, customers, "customer_id", *attributes
    ).select(
        "customer_id",
        *attributes,
        _scale_count_by_duplicates("total_purchases"),
        "average_purchase_value",
        "preferred_models",
    )


def enriched_sales(
    sales: DataFrame, customers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Enrich sales with the customer's first name and vehicle model, null where unmatched."""
    customer_names = customers.select(F.col("id").alias("customer_id"), "first_name")
    return (
        skew_aware_join(sales, customer_names, "customer_id", "left")
        .join(_build_model_name_lookup(vehicles), "vehicle_id", "left")
        .select(
            F.col("id").alias("sale_id"),
            "sale_date",
            "sale_price",
            "payment_method",
            F.col("first_name").alias("customer_name"),
            F.col("model_name").alias("vehicle_model"),
        )
    )


def build_weighted_sales(
    sales: DataFrame, customers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build a weighted form of `enriched_sales` for aggregates that don't need the customer name.

    Each row represents ``copies`` rows of `enriched_sales`. Without the name, only duplicate
    customer ids affect the result. There are usually few enough to broadcast, which avoids
    shuffling sales by customer.
    """
    duplicate_customers = broadcast_if_small(
        _listed(customers, "customer_id").filter(F.col("listings") > 1)
    )
    return (
        sales.join(duplicate_customers, "customer_id", "left")
        .join(_build_model_name_lookup(vehicles), "vehicle_id", "left")
        .select(
            "sale_date",
            "sale_price",
            "payment_method",
            F.col("model_name").alias("vehicle_model"),
            F.coalesce("listings", F.lit(1)).alias("copies"),
        )
    )


def _compute_vehicle_metrics(
    vehicles: DataFrame, sales: DataFrame, reviews: DataFrame
) -> DataFrame:
    sales_counts = sales.groupBy("vehicle_id").agg(F.count("id").alias("units_sold"))
    review_stats = reviews.groupBy(F.col("vehicle_model").alias("model_name")).agg(
        F.count("*").alias("review_count"), F.avg("rating").alias("average_rating")
    )
    return (
        _listed(vehicles, "vehicle_id", "model_name", "model_type", "year")
        .join(review_stats, "model_name", "left")
        .join(sales_counts, "vehicle_id", "left")
        .fillna(0, ["units_sold", "review_count"])
    )


def vehicle_usage(
    vehicles: DataFrame, sales: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each catalog vehicle's ``total_sales`` and its model's average rating.

    ``total_sales`` counts (sale, model review) pairs, so it grows with the number of reviews.
    Use `vehicle_units_sold` for the actual number of units sold.
    """
    pair_count = (
        F.col("listings") * F.col("units_sold") * F.greatest("review_count", F.lit(1))
    )
    return _compute_vehicle_metrics(vehicles, sales, reviews).select(
        "vehicle_id",
        "model_name",
        "model_type",
        "year",
        pair_count.alias("total_sales"),
        "average_rating",
    )


def vehicle_units_sold(
    vehicles: DataFrame, sales: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute units sold per catalog vehicle, with its model's review count and average rating."""
    return _compute_vehicle_metrics(vehicles, sales, reviews).select(
        "vehicle_id",
        "model_name",
        "model_type",
        "year",
        "units_sold",
        "review_count",
        "average_rating",
    )


def aggregate_session_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions into per-station counts and sums that are additive across batches."""
    return sessions.groupBy("station_id").agg(
        F.count("id").alias("total_sessions"),
        F.count("session_duration").alias("timed_sessions"),
        F.sum(F.col("session_duration").cast("double")).alias("total_duration"),
        F.sum("energy_consumed_kwh").alias("total_energy_consumed"),
    )


def compute_utilization_from_totals(
    stations: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute `charging_station_utilization` from `aggregate_session_totals` over all sessions."""
    station_columns = ("station_id", "city", "country", "station_type")
    return _join_dimension_totals(totals, stations, *station_columns).select(
        *station_columns,
        _scale_count_by_duplicates("total_sessions"),
        F.try_divide("total_duration", "timed_sessions").alias("average_duration"),
        _scale_sum_by_duplicates("total_energy_consumed"),
    )


def sessions_at_stations(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Join sessions to deduplicated station rows, with the duplicate count in ``copies``."""
    distinct_stations = _listed(
        stations, "station_id", "city", "state", "country", "station_type"
    )
    return sessions.join(
        broadcast_if_small(distinct_stations), "station_id"
    ).withColumnRenamed("listings", "copies")


def charging_station_utilization(stations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute session count, average duration and total energy per station.

    Stations with no sessions get a count of 0 and a null duration and energy.
    """
    return compute_utilization_from_totals(stations, aggregate_session_totals(sessions))


def vehicle_health_analysis(logs: DataFrame) -> DataFrame:
    """Derive each reading's health status from its alert text length, without parsing the JSON."""
    has_alerts = F.length("alerts") > MAX_HEALTHY_ALERTS_LENGTH
    return logs.select(
        "vehicle_id",
        "model",
        "manufacturing_year",
        "alerts",
        "maintenance_history",
        F.when(has_alerts, NEEDS_ATTENTION).otherwise(HEALTHY).alias("health_status"),
    )


# The unique key of each summary table. The other gold tables may contain duplicate rows.
GOLD_KEYS = {
    "customer_lifetime_value": ("customer_id", "first_name", "email"),
    "customer_segmentation": (
        "customer_id",
        "first_name",
        "email",
        "city",
        "state",
        "country",
    ),
    "vehicle_usage": ("vehicle_id", "model_name", "model_type", "year"),
    "charging_station_utilization": ("station_id", "city", "country", "station_type"),
}

GOLD_MODELS = {
    "customers_gold": Model(customers_gold, ("customers",)),
    "customer_lifetime_value": Model(customer_lifetime_value, ("customers", "sales")),
    "customer_segmentation": Model(
        customer_segmentation, ("customers", "sales", "vehicles")
    ),
    "enriched_sales": Model(enriched_sales, ("sales", "customers", "vehicles")),
    "vehicle_usage": Model(vehicle_usage, ("vehicles", "sales", "product_reviews")),
    "charging_station_utilization": Model(
        charging_station_utilization, ("stations", "charging_sessions")
    ),
    "vehicle_health_analysis": Model(vehicle_health_analysis, ("vehicle_health_logs",)),
}
