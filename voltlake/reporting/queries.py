"""Reports that run against a directory of raw tables, computing gold tables on demand."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.catalog import LazyTables
from voltlake.datasets import Datasets
from voltlake.models.gold import build_weighted_sales
from voltlake.models.model import build_lazy_layer
from voltlake.operators import stats
from voltlake.operators.joins import union_all
from voltlake.reporting import adhoc, questions
from voltlake.reporting.dashboard import (
    CHARTS,
    SESSION_DATASETS,
    TIME_CHARTS,
    Chart,
    Filters,
    dashboard,
)
from voltlake.runtime import repartition_if_few_files

# Default filters: two markets, restricted to vehicles that need service.
SERVICE_FILTERS = {
    "country": ("Velmora", "Ostrevia"),
    "health_status": ("Needs Attention",),
}
# The same markets, restricted to financed or leased sales.
FINANCE_FILTERS = {
    "country": SERVICE_FILTERS["country"],
    "payment_method": ("Financing", "Lease"),
}

BUSIEST_CITIES = """
    SELECT city, sum(total_sessions) AS total_sessions
    FROM charging_station_utilization
    GROUP BY city
    ORDER BY total_sessions DESC, city NULLS LAST
"""

SESSION_MEASURES = ("session_duration", "energy_consumed_kwh", "charging_rate", "cost")
FEED_KEYS = {
    "ev_customers": ("id", "first_name", "email"),
    "vehicle_sales": ("id", "customer_id"),
    "charging_sessions": ("id", "station_id"),
    "vehicle_health": ("vehicleid",),
}


def _get_weighted_sales(datasets: Datasets) -> DataFrame:
    return build_weighted_sales(
        datasets.silver["sales"],
        datasets.silver["customers"],
        datasets.silver["vehicles"],
    )


def _build_dashboard(
    datasets: Datasets, charts: Sequence[Chart], selections: Filters
) -> DataFrame:
    """Build chart data, joining sales to customer details only to filter by name or sale ID."""
    detail_filters = {"customer_name", "sale_id"} & set(selections)
    overrides = LazyTables(
        [] if detail_filters else ["enriched_sales"],
        lambda _: _get_weighted_sales(datasets),
    )
    tables = ChainMap(
        overrides, datasets.gold, build_lazy_layer(SESSION_DATASETS, datasets.silver)
    )
    return dashboard(tables, charts, selections)


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the eight dashboard charts."""
    return _build_dashboard(Datasets(spark, data_dir), CHARTS, {})


def dashboard_filtered(
    spark: SparkSession, data_dir: str, selections: Filters = SERVICE_FILTERS
) -> DataFrame:
    """Return the dashboard data, applying each filter to the tables that have its column."""
    return _build_dashboard(Datasets(spark, data_dir), CHARTS, selections)


def dashboard_time_charts(
    spark: SparkSession, data_dir: str, selections: Filters = FINANCE_FILTERS
) -> DataFrame:
    """Return the filtered sales and charging time series, each at its configured grain."""
    return _build_dashboard(Datasets(spark, data_dir), TIME_CHARTS, selections)


def adhoc_sql_preview(
    spark: SparkSession, data_dir: str, query: str = BUSIEST_CITIES
) -> DataFrame:
    """Return the first 20 rows of a SQL query on gold tables, or one ``error`` row if it fails."""
    return adhoc.preview_query(spark, Datasets(spark, data_dir).gold, query).as_frame(
        spark
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return questions.top_customers(
        Datasets(spark, data_dir).gold["customer_lifetime_value"]
    )


def top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten catalog vehicles by total sales."""
    return questions.top_vehicles(Datasets(spark, data_dir).gold["vehicle_usage"])


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by session count."""
    return questions.top_stations(
        Datasets(spark, data_dir).gold["charging_station_utilization"]
    )


def sales_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and prices by payment method, alongside the overall mean price."""
    return questions.sales_by_payment_method(
        _get_weighted_sales(Datasets(spark, data_dir))
    )


def sales_by_vehicle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and revenue by vehicle model."""
    return questions.sales_by_vehicle_model(
        _get_weighted_sales(Datasets(spark, data_dir))
    )


def price_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for sale price versus model rating."""
    datasets = Datasets(spark, data_dir)
    return questions.price_vs_rating(
        _get_weighted_sales(datasets), datasets.gold["vehicle_usage"]
    )


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by country after deduplicating identical customer records."""
    customers_df = (
        Datasets(spark, data_dir)
        .gold["customers_gold"]
        .drop("country_code", "location")
    )
    return stats.value_counts(customers_df.distinct(), "country", "customer_count")


def vehicles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count health readings and distinct vehicles by manufacturing year."""
    return questions.vehicles_by_year(
        Datasets(spark, data_dir).gold["vehicle_health_analysis"]
    )


def vehicles_needing_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health readings that indicate a vehicle needs maintenance."""
    health_df = Datasets(spark, data_dir).gold["vehicle_health_analysis"]
    return questions.vehicles_needing_attention(health_df)


def common_health_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and affected vehicles by alert type."""
    health_df = Datasets(spark, data_dir).gold["vehicle_health_analysis"]
    return questions.common_health_issues(repartition_if_few_files(health_df))


def sessions_by_time_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charging sessions at every time grain from second to year."""
    return questions.sessions_by_time_grain(
        Datasets(spark, data_dir).silver["charging_sessions"]
    )


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and date range of the enriched sales table."""
    return stats.profile_columns(Datasets(spark, data_dir).gold["enriched_sales"])


def session_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and approximate quartiles of the session measures in one pass."""
    sessions_df = Datasets(spark, data_dir).silver["charging_sessions"]
    summary_df = stats.describe(sessions_df, SESSION_MEASURES, exact=False)
    return summary_df.withColumnRenamed("column_name", "measure")


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts for the key columns of the large feeds."""
    datasets = Datasets(spark, data_dir)
    return union_all(
        stats.approximate_distinct_counts(datasets.read(table), columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in FEED_KEYS.items()
    )
