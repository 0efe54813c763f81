"""Detect schema drift by comparing a sync's records with the schemas stored by earlier syncs.

New fields are added to bronze with their inferred type. Existing fields always keep their column
and stored type. Type mismatches and files missing the field are counted and flagged for manual
review.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.literals import lookup
from voltlake.runtime import broadcast_if_small
from voltlake.sources.records import accepted, all_fields
from voltlake.sources.schemas import (
    SCHEMA_CHANGE_ACTIONS,
    COMPATIBLE_KINDS,
    discover_fields,
)

FIELD_KEY_COLUMNS = ["feed", "field_name"]
FILE = ["feed", "file_name"]
# A feed over this limit is using data values as field names. Only the most frequent become columns.
MAX_COLUMNS = 500


def resolve_field_types(
    records: DataFrame, stored_fields: DataFrame | None
) -> DataFrame:
    """Merge each feed's stored and inferred fields, keeping stored types, and add ``is_stored``."""
    inferred_fields = discover_fields(records).drop("non_null")
    if stored_fields is None:
        return inferred_fields.withColumn("is_stored", F.lit(False))
    preserved_columns = ("data_type", "spelling", "position")
    return inferred_fields.join(
        stored_fields.select(
            *FIELD_KEY_COLUMNS, F.struct(*preserved_columns).alias("old")
        ),
        FIELD_KEY_COLUMNS,
        "full",
    ).select(
        *FIELD_KEY_COLUMNS,
        *(
            F.coalesce(F.col("old")[name], name).alias(name)
            for name in preserved_columns
        ),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.col("old").isNotNull().alias("is_stored"),
    )


def column_types(fields: DataFrame) -> dict[str, dict[str, str]]:
    """Return the load types of up to `MAX_COLUMNS` fields per feed, prioritizing stored fields."""
    order_by = F.desc("is_stored"), F.desc("records"), "position", "field_name"
    rank = F.row_number().over(Window.partitionBy("feed").orderBy(*order_by))
    selected_fields = (
        fields.withColumn("place", rank).filter(F.col("place") <= MAX_COLUMNS).collect()
    )
    types_by_feed: dict[str, dict[str, str]] = {}
    for field in sorted(
        selected_fields, key=lambda field: (field.position, field.field_name)
    ):
        load_type = "text" if field.data_type == "string" else field.data_type
        types_by_feed.setdefault(field.feed, {})[field.spelling] = load_type
    return types_by_feed


def unfit_values(records: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the raw ``text`` of each value that is incompatible with its field's stored type."""
    typed_fields = fields.filter(F.col("is_stored") & (F.col("data_type") != "string"))
    return (
        _explode_field_values(accepted(records), *FILE)
        .join(
            broadcast_if_small(typed_fields.select(*FIELD_KEY_COLUMNS, "data_type")),
            FIELD_KEY_COLUMNS,
        )
        .filter(_is_type_mismatch())
        .select(*FILE, "field_name", "text")
    )


def detect_schema_drift(
    records: DataFrame, fields: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each field's statistics for this sync, its ``change`` and the required ``action``.

    ``files`` provides each file's ``is_new`` flag. Only new files can mark a field as 'removed'.
    """
    schema_counts = (
        accepted(records).groupBy(*FILE, "keys", "kinds").count().join(files, FILE)
    )
    is_non_null = F.col("kind") != "null"
    count = F.col("count")

    def count_files(prefix: str) -> list[Column]:
        return [
            F.count("*").alias(f"{prefix}_files"),
            F.count_if("is_new").alias(f"{prefix}_new"),
        ]

    feed_stats = (
        schema_counts.groupBy(*FILE, "is_new")
        .agg(F.sum(count).alias("rows"))
        .groupBy("feed")
        .agg(F.sum("rows").alias("row_count"), *count_files("all"))
    )
    placeholder_records = schema_counts.withColumns(
        {"names": F.col("keys"), "texts": F.col("keys")}
    )
    field_stats = (
        _explode_field_values(placeholder_records, *FILE, "is_new", "count")
        .join(
            broadcast_if_small(fields.select(*FIELD_KEY_COLUMNS, "data_type")),
            FIELD_KEY_COLUMNS,
        )
        .groupBy(*FILE, "is_new", "field_name")
        .agg(
            F.sum(F.when(is_non_null & ~_is_type_mismatch(), count)).alias("fit"),
            F.sum(F.when(_is_type_mismatch(), count)).alias("unfit"),
        )
        .groupBy(FIELD_KEY_COLUMNS)
        .agg(
            F.sum("fit").alias("fit"),
            F.sum("unfit").alias("unfit"),
            *count_files("own"),
        )
    )
    change = (
        F.when(~F.col("is_stored"), "added")
        .when(F.col("unfit") > 0, "retyped")
        .when(F.col("own_new") < F.col("all_new"), "removed")
        .otherwise("unchanged")
    )
    stats = (
        fields.join(feed_stats, "feed", "left")
        .join(field_stats, FIELD_KEY_COLUMNS, "left")
        .fillna(0)
    )
    return stats.select(
        *FIELD_KEY_COLUMNS,
        "data_type",
        "row_count",
        F.col("fit").alias("non_null_count"),
        F.col("unfit").alias("unfit_values"),
        (F.col("all_files") - F.col("own_files")).alias("files_lacking"),
        change.alias("change"),
        lookup(change, SCHEMA_CHANGE_ACTIONS).alias("action"),
        "spelling",
        "position",
    )


def _explode_field_values(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode records to one row per field, keeping the first of any case-insensitive duplicates."""
    return (
        records.select(
            *passthrough_columns,
            "keys",
            F.posexplode(all_fields()).alias("at", "field"),
        )
        .filter(F.array_position("keys", F.col("field.key")) == F.col("at") + 1)
        .select(
            *passthrough_columns,
            F.col("field.key").alias("field_name"),
            "field.kind",
            "field.text",
        )
    )


def _is_type_mismatch() -> Column:
    kind = F.col("kind")
    is_compatible = F.col("data_type") == "string"
    for data_type, allowed_kinds in COMPATIBLE_KINDS.items():
        is_compatible |= (F.col("data_type") == data_type) & kind.isin(allowed_kinds)
    return (kind != "null") & ~is_compatible
