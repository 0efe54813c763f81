"""Jobs that each build a single model from a directory of raw tables.

Table jobs write to the lake at ``lake_root``, or to a scratch lake, and return the stored table.
View jobs register a temporary view under the model's name.
"""

from pyspark.sql import DataFrame, SparkSession

from voltlake.catalog import register_temp_view
from voltlake.datasets import Datasets
from voltlake.lake import GOLD, REPORTS, SILVER, Lake
from voltlake.models import gold, silver, views
from voltlake.runtime import run_together


def _store_typed_feed(
    datasets: Datasets, lake: Lake, feed: str, strict: bool
) -> DataFrame:
    bronze = datasets.bronze[feed]
    typed_df = silver.SILVER_MODELS[feed].definition(bronze, strict)
    parse_errors = silver.unreadable_values(bronze, feed)
    stored_df, _ = run_together(
        datasets.spark,
        lambda: lake.table(SILVER, feed).replace(typed_df),
        lambda: lake.table(REPORTS, f"unreadable_{feed}").replace(parse_errors),
    )
    return stored_df


def _store_silver(
    spark: SparkSession, data_dir: str, root: str | None, name: str
) -> DataFrame:
    return (
        Lake.at(spark, root)
        .table(SILVER, name)
        .replace(Datasets(spark, data_dir).silver[name])
    )


def _store_gold(
    spark: SparkSession, data_dir: str, root: str | None, name: str
) -> DataFrame:
    return (
        Lake.at(spark, root)
        .table(GOLD, name)
        .replace(Datasets(spark, data_dir).gold[name])
    )


def _publish(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return register_temp_view(
        views.VIEWS[name].build(Datasets(spark, data_dir).gold), name
    )


def silver_sales(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write silver sales with parsed dates and prices, plus a report of unparseable values."""
    return _store_typed_feed(
        Datasets(spark, data_dir), Lake.at(spark, lake_root), "sales", strict
    )


def silver_product_reviews(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write silver reviews with parsed dates and trimmed text, plus a report of invalid dates."""
    lake = Lake.at(spark, lake_root)
    return _store_typed_feed(Datasets(spark, data_dir), lake, "product_reviews", strict)


def silver_customers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write customers with the silver schema."""
    return _store_silver(spark, data_dir, lake_root, "customers")


def silver_vehicles(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the vehicle catalog with the silver schema."""
    return _store_silver(spark, data_dir, lake_root, "vehicles")


def silver_stations(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write charging stations with the silver schema."""
    return _store_silver(spark, data_dir, lake_root, "stations")


def silver_charging_sessions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write charging sessions with the silver schema."""
    return _store_silver(spark, data_dir, lake_root, "charging_sessions")


def silver_vehicle_health_logs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write diagnostic readings to silver with snake_case column names."""
    return _store_silver(spark, data_dir, lake_root, "vehicle_health_logs")


def customers_gold(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the gold table of customers with a country code and display location."""
    return _store_gold(spark, data_dir, lake_root, "customers_gold")


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the gold table of total spend and transaction count per customer."""
    return _store_gold(spark, data_dir, lake_root, "customer_lifetime_value")


def customer_segmentation(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the gold table of location and purchase metrics per customer."""
    return _store_gold(spark, data_dir, lake_root, "customer_segmentation")


def enriched_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the gold table of sales enriched with customer first name and vehicle model."""
    return _store_gold(spark, data_dir, lake_root, "enriched_sales")


def vehicle_usage(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the gold table of sales and rating metrics per catalog vehicle."""
    return _store_gold(spark, data_dir, lake_root, "vehicle_usage")


def charging_station_utilization(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the gold table of utilization metrics per charging station."""
    return _store_gold(spark, data_dir, lake_root, "charging_station_utilization")


def vehicle_health_analysis(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the gold table of diagnostic readings with their health status."""
    return _store_gold(spark, data_dir, lake_root, "vehicle_health_analysis")


def vehicle_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual units sold per catalog vehicle, with its model's review metrics."""
    tables = Datasets(spark, data_dir).silver
    return gold.vehicle_units_sold(
        tables["vehicles"], tables["sales"], tables["product_reviews"]
    )


def customer_vehicle_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of each customer's spend, region and purchased models."""
    return _publish(spark, data_dir, "customer_vehicle_insights")


def station_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of average energy per session for stations with at least one session."""
    return _publish(spark, data_dir, "station_performance")


def sales_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view joining each sale to the metrics of every catalog vehicle of its model."""
    return _publish(spark, data_dir, "sales_with_ratings")


def sales_with_model_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view joining each sale to a single row of model-level metrics."""
    return _publish(spark, data_dir, "sales_with_model_ratings")
