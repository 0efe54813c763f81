"""Quarantine rows that would fail the silver quality gate, so that valid rows can proceed."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.quality.metrics import EMAIL_PATTERN, is_malformed, is_missing
from voltlake.runtime import broadcast_if_small

# Health logs have no primary key because each vehicle has many readings.
PRIMARY_KEYS = {
    "customers": "id",
    "sales": "id",
    "vehicles": "id",
    "product_reviews": "review_id",
    "stations": "id",
    "charging_sessions": "id",
}


class Split(NamedTuple):
    """Valid rows, and quarantined rows with their ``reasons``. Each input row is in exactly one."""

    clean: DataFrame
    quarantined: DataFrame


def _get_quarantine_conditions(table: str) -> dict[str, Column]:
    match table:
        case "customers":
            return {
                "missing email": is_missing("email"),
                "invalid email": is_malformed("email", EMAIL_PATTERN),
            }
        case "sales":
            return {
                "missing customer": is_missing("customer_id"),
                "missing price": is_missing("sale_price"),
                "negative price": F.col("sale_price") < 0,
            }
        case "product_reviews":
            return {"rating out of range": ~F.col("rating").between(1, 5)}
        case "stations":
            return {"missing city": is_missing("city")}
        case "charging_sessions":
            return {
                "negative energy": F.col("energy_consumed_kwh") < 0,
                "negative cost": F.col("cost") < 0,
            }
        case "vehicle_health_logs":
            return {"missing vehicle": is_missing("vehicle_id")}
    return {}


def split_invalid_rows(df: DataFrame, table: str) -> Split:
    """Split a silver table into valid and quarantined rows.

    All rows with a duplicate primary key are quarantined, since none is known to be correct.
    """
    conditions = _get_quarantine_conditions(table)
    flagged_df = df
    if key := PRIMARY_KEYS.get(table):
        key_counts = (
            df.dropna(subset=[key]).groupBy(key).agg(F.count("*").alias("copies"))
        )
        flagged_df = df.join(
            broadcast_if_small(key_counts.filter(F.col("copies") > 1)), key, "left"
        )
        conditions[f"repeated {key}"] = F.col("copies").isNotNull()
    is_invalid = F.coalesce(reduce(or_, conditions.values()), F.lit(False))
    reasons = F.array_compact(
        F.array(
            *(F.when(condition, reason) for reason, condition in conditions.items())
        )
    )
    return Split(
        flagged_df.filter(~is_invalid).select(*df.columns),
        flagged_df.filter(is_invalid).select(*df.columns, reasons.alias("reasons")),
    )
