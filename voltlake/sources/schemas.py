"""Schema inference and schema drift detection for feeds.

Records have few distinct shapes (field names and value kinds), so both jobs deduplicate by shape
before processing individual fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.runtime import broadcast_if_small, materialize
from voltlake.sources.records import accepted

# Value kinds compatible with each inferred type, narrowest type first.
COMPATIBLE_KINDS = {
    "bigint": ["integer"],
    "double": ["integer", "number"],
    "boolean": ["boolean"],
    "array": ["array"],
    "object": ["object"],
}

# Added fields propagate to bronze automatically; other changes require manual review.
SCHEMA_CHANGE_ACTIONS = {"added": "propagate", "removed": "review", "retyped": "review"}


def discover_fields(records_df: DataFrame) -> DataFrame:
    """Return the inferred type, record count and non-null count per feed and lowercased field.

    ``spelling`` and ``position`` hold the field's original name and ordinal position in the source.
    """
    shapes_df = accepted(records_df).groupBy("feed", "names", "keys", "kinds").count()
    field_kinds = F.filter(
        "kinds", lambda kind, index: F.col("keys")[index] == F.col("field_name")
    )
    position = F.array_position("keys", F.col("field_name")).cast("int")
    field_stats_df = (
        shapes_df.withColumn("field_name", F.explode(F.array_distinct("keys")))
        .withColumn("kinds", F.array_except(field_kinds, F.lit(["null"])))
        .groupBy("feed", "field_name")
        .agg(
            F.flatten(F.collect_set("kinds")).alias("kinds"),
            F.sum("count").alias("records"),
            F.sum(F.when(F.size("kinds") > 0, F.col("count")).otherwise(0)).alias(
                "non_null"
            ),
            F.min(F.element_at("names", position)).alias("spelling"),
            F.min(position).alias("position"),
        )
    )
    return field_stats_df.select(
        "feed",
        "field_name",
        _narrowest_type(F.col("kinds")).alias("data_type"),
        "records",
        "non_null",
        "spelling",
        "position",
    )


def _narrowest_type(kinds: Column) -> Column:
    data_type = F.when(F.size(kinds) == 0, "string")
    for type_name, compatible in COMPATIBLE_KINDS.items():
        data_type = data_type.when(
            F.size(F.array_except(kinds, F.lit(compatible))) == 0, type_name
        )
    return data_type.otherwise("string")


def schema_changes(records_df: DataFrame) -> DataFrame:
    """Return the fields added, removed or retyped in each file relative to its feed's first file.

    A field is retyped if it has non-null values in both files but no JSON type in common.
    """
    file_schemas_df = materialize(_fields_by_file(records_df))
    baselines_df = file_schemas_df.groupBy("feed").agg(
        F.min_by("fields", F.struct("landed_at", "file_name")).alias("baseline")
    )
    current = F.col("fields")
    baseline = F.col("baseline")
    current_non_null = _non_null_fields(current)
    baseline_non_null = _non_null_fields(baseline)
    names_by_change_type = {
        "added": F.array_except(current["name"], baseline["name"]),
        "removed": F.array_except(baseline["name"], current["name"]),
        "retyped": F.array_except(
            F.array_intersect(current_non_null["name"], baseline_non_null["name"]),
            F.array_intersect(current_non_null, baseline_non_null)["name"],
        ),
    }
    changes = [
        F.struct(
            names.alias("names"),
            F.lit(change_type).alias("change"),
            F.lit(SCHEMA_CHANGE_ACTIONS[change_type]).alias("action"),
        )
        for change_type, names in names_by_change_type.items()
    ]
    return (
        file_schemas_df.join(broadcast_if_small(baselines_df), "feed")
        .select("feed", "file_name", F.inline(F.array(*changes)))
        .select(
            "feed",
            "file_name",
            F.explode("names").alias("field_name"),
            "change",
            "action",
        )
    )


def _non_null_fields(fields: Column) -> Column:
    return F.filter(fields, lambda field: field["type"] != "null")


def _fields_by_file(records_df: DataFrame) -> DataFrame:
    def build_field_struct(key: Column, kind: Column) -> Column:
        json_type = (
            F.when((F.col("file_format") == "csv") & (kind != "null"), "string")
            .when(kind == "integer", "number")
            .otherwise(kind)
        )
        return F.struct(key.alias("name"), json_type.alias("type"))

    file_cols = ("feed", "file_name", "landed_at")
    return (
        accepted(records_df)
        .select(
            *file_cols, F.zip_with("keys", "kinds", build_field_struct).alias("shape")
        )
        .distinct()
        .groupBy(*file_cols)
        .agg(F.array_distinct(F.flatten(F.collect_list("shape"))).alias("fields"))
    )
