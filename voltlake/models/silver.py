"""Silver layer: standardize bronze names and types, keeping all rows and dropping ingest columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.parsing import (
    is_unparseable,
    fail_on_parse_error,
    parse_decimal,
    parse_iso_date,
    parse_us_date,
)
from voltlake.models.model import Model

# Parsers for the bronze string columns that need type conversion, keyed by feed.
PARSERS = {
    "sales": {"sale_date": parse_us_date, "sale_price": parse_decimal},
    "product_reviews": {"reviewdate": parse_iso_date},
}


def _parse_column(feed: str, column: str, strict: bool = False) -> Column:
    parsed = PARSERS[feed][column](F.col(column))
    return fail_on_parse_error(F.col(column), parsed, column) if strict else parsed


def customers(bronze: DataFrame) -> DataFrame:
    """Select customer ids, names and contact details."""
    return bronze.select(
        "id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "address",
        "city",
        "state",
        "country",
    )


def sales(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Parse sale dates and prices, converting unparseable values to null.

    With ``strict``, an unparseable price fails the job instead.
    """
    return bronze.select(
        "id",
        "customer_id",
        "vehicle_id",
        _parse_column("sales", "sale_date").alias("sale_date"),
        _parse_column("sales", "sale_price", strict).alias("sale_price"),
        "payment_method",
    )


def vehicles(bronze: DataFrame) -> DataFrame:
    """Select the vehicle catalog columns and standardize their names."""
    return bronze.select(
        "id",
        "model_name",
        "model_type",
        "color",
        F.col("model_year").alias("year"),
        F.col("driving_range").alias("range"),
        "battery_capacity",
        "charging_time",
    )


def product_reviews(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Parse review dates and trim review text, converting unparseable dates to null.

    With ``strict``, an unparseable date fails the job instead.
    """
    return bronze.select(
        F.col("customerid").alias("customer_id"),
        F.col("reviewid").alias("review_id"),
        _parse_column("product_reviews", "reviewdate", strict).alias("review_date"),
        "rating",
        F.trim("reviewtext").alias("review_text"),
        F.col("vehiclemodel").alias("vehicle_model"),
    )


def stations(bronze: DataFrame) -> DataFrame:
    """Select the charging station columns."""
    return bronze.select(
        "id",
        "address",
        "city",
        "state",
        "country",
        "station_type",
        "number_of_chargers",
        "operational_status",
    )


def charging_sessions(bronze: DataFrame) -> DataFrame:
    """Select the charging session columns."""
    return bronze.select(
        "id",
        "station_id",
        "session_duration",
        "energy_consumed_kwh",
        "charging_rate",
        "cost",
        "start_time",
        "end_time",
    )


def vehicle_health_logs(bronze: DataFrame) -> DataFrame:
    """Standardize health log column names; alerts and maintenance history remain JSON strings."""
    return bronze.select(
        F.col("vehicleid").alias("vehicle_id"),
        "model",
        F.col("manufacturingyear").alias("manufacturing_year"),
        "alerts",
        F.col("maintenancehistory").alias("maintenance_history"),
    )


def unreadable_values(bronze: DataFrame, feed: str) -> DataFrame:
    """Return each distinct unparseable value in a feed, with its column name and row count."""
    parse_checks = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.when(
                is_unparseable(F.col(column), _parse_column(feed, column)),
                F.col(column),
            ).alias("text"),
        )
        for column in PARSERS[feed]
    ]
    return (
        bronze.select(F.inline(F.array(*parse_checks)))
        .filter(F.col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("row_count"))
    )


SILVER_MODELS = {
    "customers": Model(customers, ("customers",)),
    "sales": Model(sales, ("sales",)),
    "vehicles": Model(vehicles, ("vehicles",)),
    "product_reviews": Model(product_reviews, ("product_reviews",)),
    "stations": Model(stations, ("stations",)),
    "charging_sessions": Model(charging_sessions, ("charging_sessions",)),
    "vehicle_health_logs": Model(vehicle_health_logs, ("vehicle_health",)),
}
