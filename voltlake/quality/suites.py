"""Data quality check suites for the silver and gold tables."""

from collections.abc import Sequence
from datetime import datetime

from voltlake.models.gold import HEALTHY, NEEDS_ATTENTION
from voltlake.quality import metrics
from voltlake.quality.checks import Check
from voltlake.quality.monitors import (
    FRESHNESS_THRESHOLDS,
    VOLUME_THRESHOLDS,
    latest_volume_deviations,
)
from voltlake.quality.rules import above, at_least, at_most, below, between, equals

# Accepted values for the vehicle catalog and the stations table.
MODEL_NAMES = ("Zephrix", "Marlune", "Torvane", "Oskelia", "Brivette")
MODEL_TYPES = ("Sedan", "SUV", "Hatchback", "Coupe", "Crossover")
STATION_STATUSES = ("Active", "Inactive", "Maintenance", "Planned")

SHORT_FIVE_STAR_REVIEW = "rating = 5 AND length(review_text) < 10"

EQUALS_ZERO = equals(0)


def _has_rows(table: str) -> Check:
    return Check(table, metrics.row_count(), above(0))


def _not_null(table: str, column: str) -> Check:
    return Check(table, metrics.null_count(column), EQUALS_ZERO, name="not_null")


def _key(table: str, column: str) -> tuple[Check, Check]:
    return (
        Check(table, metrics.null_key_count(column), EQUALS_ZERO, name="not_null"),
        Check(table, metrics.duplicate_count(column), EQUALS_ZERO, name="unique"),
    )


def _accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    return Check(
        table,
        metrics.unlisted_values(column, values),
        EQUALS_ZERO,
        name="accepted_values",
    )


SALES_HAVE_CUSTOMERS = Check(
    "sales",
    metrics.orphan_count("customer_id", "customers", "id"),
    EQUALS_ZERO,
    name="relationships",
)

# Key tests document model assumptions. They are reported with a build but are non-blocking.
SILVER_KEY_TESTS = (
    *_key("customers", "id"),
    _not_null("customers", "email"),
    *_key("sales", "id"),
    _not_null("sales", "customer_id"),
    SALES_HAVE_CUSTOMERS,
    *_key("vehicles", "id"),
    _accepted_values("vehicles", "model_name", MODEL_NAMES),
    _accepted_values("vehicles", "model_type", MODEL_TYPES),
    *_key("product_reviews", "review_id"),
    _not_null("product_reviews", "customer_id"),
    *_key("stations", "id"),
    *_key("charging_sessions", "id"),
    _not_null("vehicle_health_logs", "vehicle_id"),
)

GOLD_KEY_TESTS = (
    *_key("customers_gold", "customer_id"),
    *_key("customer_lifetime_value", "customer_id"),
    *_key("customer_segmentation", "customer_id"),
    *_key("enriched_sales", "sale_id"),
    *_key("vehicle_usage", "vehicle_id"),
    *_key("charging_station_utilization", "station_id"),
    _not_null("vehicle_health_analysis", "vehicle_id"),
)

# Quality gates determine whether a checked refresh can proceed past a layer.
SILVER_CHECKS = (
    _has_rows("customers"),
    Check("customers", metrics.duplicate_count("id"), EQUALS_ZERO),
    Check("customers", metrics.missing_count("email"), EQUALS_ZERO),
    Check(
        "customers",
        metrics.malformed_count("email", metrics.EMAIL_PATTERN),
        EQUALS_ZERO,
    ),
    _has_rows("sales"),
    Check("sales", metrics.missing_count("customer_id"), EQUALS_ZERO),
    Check("sales", metrics.missing_count("sale_price"), EQUALS_ZERO),
    Check("sales", metrics.minimum("sale_price"), at_least(0)),
    _has_rows("vehicles"),
    Check("vehicles", metrics.duplicate_count("id"), EQUALS_ZERO),
    _has_rows("product_reviews"),
    Check("product_reviews", metrics.duplicate_count("review_id"), EQUALS_ZERO),
    Check("product_reviews", metrics.minimum("rating"), at_least(1)),
    Check("product_reviews", metrics.maximum("rating"), at_most(5)),
    _has_rows("stations"),
    Check("stations", metrics.duplicate_count("id"), EQUALS_ZERO),
    Check("stations", metrics.missing_count("city"), EQUALS_ZERO),
    _has_rows("charging_sessions"),
    Check("charging_sessions", metrics.duplicate_count("id"), EQUALS_ZERO),
    Check("charging_sessions", metrics.minimum("energy_consumed_kwh"), at_least(0)),
    Check("charging_sessions", metrics.minimum("cost"), at_least(0)),
    _has_rows("vehicle_health_logs"),
    Check("vehicle_health_logs", metrics.missing_count("vehicle_id"), EQUALS_ZERO),
)

GOLD_CHECKS = (
    _has_rows("customer_lifetime_value"),
    Check(
        "customer_lifetime_value", metrics.duplicate_count("customer_id"), EQUALS_ZERO
    ),
    Check("customer_lifetime_value", metrics.average("total_spent"), above(0)),
    Check(
        "customer_lifetime_value", metrics.maximum("total_transactions"), below(10_000)
    ),
    _has_rows("customer_segmentation"),
    Check("customer_segmentation", metrics.duplicate_count("customer_id"), EQUALS_ZERO),
    _has_rows("enriched_sales"),
    Check("enriched_sales", metrics.duplicate_count("sale_id"), EQUALS_ZERO),
    _has_rows("vehicle_usage"),
    Check("vehicle_usage", metrics.duplicate_count("vehicle_id"), EQUALS_ZERO),
    Check("vehicle_usage", metrics.minimum("total_sales"), at_least(0)),
    _has_rows("charging_station_utilization"),
    Check(
        "charging_station_utilization",
        metrics.duplicate_count("station_id"),
        EQUALS_ZERO,
    ),
    Check(
        "charging_station_utilization", metrics.minimum("total_sessions"), at_least(0)
    ),
    Check(
        "charging_station_utilization",
        metrics.minimum("total_energy_consumed"),
        at_least(0),
    ),
    _has_rows("vehicle_health_analysis"),
    Check(
        "vehicle_health_analysis",
        metrics.disallowed_count("health_status", (HEALTHY, NEEDS_ATTENTION)),
        EQUALS_ZERO,
    ),
)

# Checks that deliberately fail on valid data, used to exercise scan failure handling.
DRILL_CHECKS = (
    Check("customers", metrics.row_count(), above(1_000_000)),
    Check("customers", metrics.row_count(), equals(999_999)),
    Check("sales", metrics.minimum("sale_price"), above(100_000)),
    Check("sales", metrics.maximum("sale_price"), below(100)),
    Check("charging_sessions", metrics.average("energy_consumed_kwh"), above(500)),
    Check("charging_sessions", metrics.row_count(), EQUALS_ZERO),
)


def advanced_checks(now: datetime) -> tuple[Check, ...]:
    """Return advanced checks for silver and ``sales_loads`` (the sales load log with row counts).

    The customer feed has no ``created_at`` yet, so its freshness check reports an error.
    """
    contact_columns = ("id", "email", "first_name", "city", "state", "country")
    invalid_status_percent = metrics.disallowed_percent(
        "operational_status", STATION_STATUSES
    )
    return (
        Check(
            "customers", metrics.age_seconds("created_at", now), **FRESHNESS_THRESHOLDS
        ),
        Check("customers", metrics.absent_columns(*contact_columns), EQUALS_ZERO),
        Check("sales_loads", latest_volume_deviations(), **VOLUME_THRESHOLDS),
        SALES_HAVE_CUSTOMERS,
        Check(
            "charging_sessions",
            metrics.average("energy_consumed_kwh"),
            between(10, 100),
        ),
        Check("charging_sessions", metrics.deviation("energy_consumed_kwh"), below(50)),
        Check(
            "product_reviews", metrics.failed_rows(SHORT_FIVE_STAR_REVIEW), EQUALS_ZERO
        ),
        Check(
            "stations", metrics.missing_percent("city"), must=below(5), should=below(2)
        ),
        Check("stations", invalid_status_percent, below(1)),
        Check("vehicle_health_logs", metrics.row_count(), at_least(1_000)),
        Check(
            "vehicle_health_logs",
            metrics.duplicate_percent("vehicle_id", "model"),
            below(100),
        ),
    )
