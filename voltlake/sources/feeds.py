"""Definitions of the seven feeds and the bronze schemas that the silver layer expects."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voltlake.catalog import LazyTables, Tables
from voltlake.functions.literals import named_column
from voltlake.functions.parsing import parse_decimal, parse_integer, parse_iso_time
from voltlake.sources.records import SOURCE_TEXTS_COLUMN


@dataclass(frozen=True)
class Feed:
    """A feed's bronze schema and a mapping from renamed columns to their source names."""

    schema: str
    source_names: Mapping[str, str] = field(default_factory=dict)


FEEDS = {
    "customers": Feed(
        "id bigint, first_name string, last_name string, email string, phone string, "
        "address string, city string, state string, country string"
    ),
    "sales": Feed(
        "id bigint, customer_id bigint, vehicle_id bigint, sale_date string, sale_price string, "
        "payment_method string"
    ),
    "vehicles": Feed(
        "id bigint, model_name string, model_type string, battery_capacity bigint, "
        "driving_range bigint, color string, model_year bigint, charging_time bigint",
        {"driving_range": "range", "model_year": "year"},
    ),
    "product_reviews": Feed(
        "reviewid string, customerid string, reviewdate string, rating bigint, "
        "reviewtext string, vehiclemodel string",
        {"reviewdate": "date"},
    ),
    "stations": Feed(
        "id bigint, address string, city string, state string, country string, "
        "station_type string, number_of_chargers bigint, operational_status string"
    ),
    "charging_sessions": Feed(
        "id bigint, station_id bigint, session_duration bigint, energy_consumed_kwh double, "
        "charging_rate double, cost double, start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    "vehicle_health": Feed(
        "vehicleid string, model string, manufacturingyear bigint, alerts string, "
        "maintenancehistory string"
    ),
}

# Explicit field types for loading a feed's files without schema inference.
CUSTOMER_FIELDS = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "loyalty_tier": "string",
}
SESSION_FIELDS = {
    "id": "bigint",
    "station_id": "bigint",
    "session_duration": "bigint",
    "energy_consumed_kwh": "double",
    "charging_rate": "double",
    "cost": "double",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
}
HEALTH_FIELDS = {
    "VehicleID": "string",
    "Model": "string",
    "ManufacturingYear": "bigint",
    "Alerts": "text",
    "MaintenanceHistory": "text",
}

TEXT_PARSERS = {
    "bigint": lambda text: parse_integer(F.regexp_replace(text, r"\.0+\z", "")),
    "double": parse_decimal,
    "timestamp_ntz": parse_iso_time,
    "string": lambda text: text,
}


def conform_to_schema(df: DataFrame, feed: str) -> DataFrame:
    """Convert a synced table from its inferred schema to the feed's declared schema.

    Values are parsed from the raw source text, so the inferred type does not affect the result.
    Column names are matched case-insensitively. Missing columns and unparseable values (see
    `unreadable_fields`) become null, and extra columns are dropped.
    """
    schema = StructType.fromDDL(FEEDS[feed].schema)
    return df.select(
        *(
            _raw_and_typed_columns(df, feed, column)[1].alias(column.name)
            for column in schema
        )
    )


def unreadable_fields(df: DataFrame, feed: str) -> DataFrame:
    """Count the values that `conform_to_schema` cannot parse, by ``column_name`` and ``text``."""

    def build_parse_failure(column: StructField) -> Column:
        raw_text, value = _raw_and_typed_columns(df, feed, column)
        unparsed_text = F.when(value.isNull(), raw_text).alias("text")
        return F.struct(F.lit(column.name).alias("column_name"), unparsed_text)

    return (
        df.select(
            F.inline(
                F.array(
                    *map(build_parse_failure, StructType.fromDDL(FEEDS[feed].schema))
                )
            )
        )
        .filter(F.col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("row_count"))
    )


def _raw_and_typed_columns(
    df: DataFrame, feed: str, column: StructField
) -> tuple[Column, Column]:
    """Return a column's raw source text and its value converted to the target type."""
    stored_types = {name.lower(): data_type for name, data_type in df.dtypes}
    candidate_names = (column.name, FEEDS[feed].source_names.get(column.name))
    name = next((name for name in candidate_names if name in stored_types), None)
    target_type = column.dataType.simpleString()
    if name is None:
        return F.lit(None).cast("string"), F.lit(None).cast(target_type)
    stored_value = named_column(name)
    if stored_types[name] == target_type:
        value = stored_value
    elif (stored_types[name], target_type) == ("double", "bigint"):
        value = F.when(
            stored_value == F.rint(stored_value), stored_value.try_cast(target_type)
        )
    else:
        value = TEXT_PARSERS[target_type](stored_value.cast("string"))
    if SOURCE_TEXTS_COLUMN not in stored_types or stored_types[name] == "string":
        return stored_value.cast("string"), value
    raw_text = F.try_element_at(SOURCE_TEXTS_COLUMN, F.lit(name))
    value = F.when(raw_text.isNull(), value).otherwise(
        TEXT_PARSERS[target_type](raw_text)
    )
    return F.coalesce(raw_text, stored_value.cast("string")), value


def conform_feeds(bronze_tables: Tables) -> Tables:
    """Lazily conform the seven synced bronze tables to the schemas the silver models expect."""
    return LazyTables(FEEDS, lambda feed: conform_to_schema(bronze_tables[feed], feed))
