"""Recency, frequency and monetary (RFM) features from the silver customers and sales tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.clustering.scaling import scaled_name
from voltlake.models.gold import customer_lifetime_value
from voltlake.runtime import broadcast_if_small, materialize

FEATURES = ("recency", "frequency", "monetary")
SCALED_FEATURES = tuple(map(scaled_name, FEATURES))


def _last_purchase_date() -> Column:
    """Return the latest sale date, excluding refunds and zero-price sales."""
    return F.max(F.when(F.col("sale_price") > 0, F.col("sale_date")))


def _has_usable_features() -> Column:
    return (F.col("recency") >= 0) & (F.col("frequency") > 0) & (F.col("monetary") > 0)


def rfm_features(
    customers: DataFrame, sales: DataFrame, analysis_date: date | None = None
) -> DataFrame:
    """Compute RFM features for each lifetime-value row as of ``analysis_date``.

    ``analysis_date`` defaults to the latest purchase date. Recency is aggregated by first name,
    so customers with the same first name share their most recent purchase date. Use
    `rfm_features_by_id` to aggregate by customer id instead.
    """
    named_customers = customers.filter(F.col("first_name").isNotNull())
    buyers = materialize(
        customer_lifetime_value(
            named_customers, sales, last_purchase=_last_purchase_date()
        )
        .filter(F.col("total_spent").isNotNull())
        .select(
            "customer_id",
            "first_name",
            "total_transactions",
            "total_spent",
            "last_purchase",
        )
    )
    latest_by_name = buyers.groupBy("first_name").agg(
        F.max("last_purchase").alias("latest")
    )
    as_of_date = (
        F.lit(analysis_date)
        if analysis_date
        else buyers.agg(F.max("last_purchase")).scalar()
    )
    return (
        buyers.join(broadcast_if_small(latest_by_name), "first_name")
        .withColumn("analysis_date", as_of_date)
        .select(
            "customer_id",
            "first_name",
            F.datediff("analysis_date", "latest").alias("recency"),
            F.col("total_transactions").alias("frequency"),
            F.col("total_spent").alias("monetary"),
            "analysis_date",
        )
        .filter(_has_usable_features())
    )


def rfm_features_by_id(
    customers: DataFrame, sales: DataFrame, analysis_date: date
) -> DataFrame:
    """Compute RFM features per customer id, deduplicating customer ids before the join.

    Customers whose last purchase is after ``analysis_date`` are excluded.
    """
    customer_ids = customers.select(F.col("id").alias("customer_id")).distinct()
    return (
        sales.groupBy("customer_id")
        .agg(
            F.datediff(F.lit(analysis_date), _last_purchase_date()).alias("recency"),
            F.count("id").alias("frequency"),
            F.sum("sale_price").alias("monetary"),
        )
        .filter(_has_usable_features())
        .join(customer_ids, "customer_id")
    )
