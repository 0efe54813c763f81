"""Parse landed CSV and JSON Lines files into records without a predefined schema.

Spark's built-in readers apply one schema to all files (by position for CSV) and coerce or drop
values that do not match. Feeds add, drop and reorder columns between files, so each record here
stores its own fields as four parallel arrays:

    names   the original field names
    keys    the lowercased field names
    kinds   null, boolean, integer, number, string, array or object
    texts   the raw values: unquoted content for strings, compact JSON otherwise

Malformed records have a non-null ``reject_reason``; their raw text is in ``record``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.parsing import is_full_match, parse_iso_time
from voltlake.functions.variants import (
    allow_repeated_fields,
    json_fields,
    json_kind,
    parse_json,
)
from voltlake.sources.splitting import CSV_FIELD, CSV_FIELDS, QUOTED_CONTENT

FILE_COLUMNS = ("file_name", "feed", "file_format", "landed_at")
# Column that stores the `source_texts` map in a synced bronze table.
SOURCE_TEXTS_COLUMN = "_source_texts"

CSV_RECORD = rf"({CSV_FIELDS})(?:\r?\n|\z)"
QUOTED_FIELD = rf'(?s)"({QUOTED_CONTENT})"(.*)'
UNCLOSED_RECORD = rf'(?:{CSV_FIELD},)*+"{QUOTED_CONTENT}'
CSV_KIND = r"""
    CASE WHEN {text} = '' THEN 'null'
         WHEN {text} NOT RLIKE r'\A-?\d++(?:\.\d++)?\z' THEN 'string'
         WHEN NOT contains({text}, '.') AND try_cast({text} AS bigint) IS NOT NULL THEN 'integer'
         WHEN {text} IS NOT NULL THEN 'number' END
"""
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# SQL templates that convert a field to each target type from its kind and text. "string" accepts
# a JSON string or any CSV value; "text" accepts any value, with nested values serialized as JSON.
FIELD_TYPES = {
    "bigint": "CASE WHEN {kind} = 'integer' THEN CAST({text} AS bigint) END",
    "double": "CASE WHEN {kind} IN ('integer', 'number') THEN CAST({text} AS double) END",
    "boolean": "CASE WHEN {kind} = 'boolean' THEN CAST({text} AS boolean) END",
    "array": "CASE WHEN {kind} = 'array' THEN {text} END",
    "object": "CASE WHEN {kind} = 'object' THEN {text} END",
    "string": "if(file_format = 'csv', nullif({text}, ''), if({kind} = 'string', {text}, NULL))",
    "text": "CASE WHEN {kind} <> 'null' THEN {text} END",
}


def parse_records(files_df: DataFrame, csv_kinds: bool = True) -> DataFrame:
    """Parse CSV and JSON Lines files into one row per record, skipping empty lines.

    Disable ``csv_kinds`` to skip CSV type inference when loading with declared types. ``kinds`` is
    then null for CSV records, and the field accessors below infer only the kinds they need.
    """
    allow_repeated_fields(files_df.sparkSession)
    kinds_sql = (
        f"transform(texts, text -> {CSV_KIND.format(text='text')})"
        if csv_kinds
        else "NULL"
    )
    csv_df = _parse_csv_records(files_df.filter(F.col("file_format") == "csv"))
    csv_df = csv_df.withColumn("kinds", F.expr(kinds_sql).cast("array<string>"))
    return csv_df.unionByName(
        _parse_jsonl_records(files_df.filter(F.col("file_format") == "jsonl"))
    )


def accepted(records_df: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return records_df.filter(F.col("reject_reason").isNull())


def rejected(records_df: DataFrame) -> DataFrame:
    """Return malformed records with their feed, file name, raw text and reject reason."""
    return records_df.filter(F.col("reject_reason").isNotNull()).select(
        "feed", "file_name", "record", "reject_reason"
    )


def field_kind(name: str) -> Column:
    """Return a field's kind by case-insensitive name, or null if the field is missing."""
    return F.expr(_field_kind_sql(name))


def field_value(name: str, field_type: str) -> Column:
    """Cast a field to timestamp_ntz or one of `FIELD_TYPES`; null if missing or incompatible."""
    if field_type == "timestamp_ntz":
        return parse_iso_time(field_value(name, "text"))
    if field_type not in FIELD_TYPES:
        raise ValueError(f"Unknown type {field_type!r} for field {name!r}")
    kind_sql = _field_kind_sql(name)
    text_sql = _field_lookup_sql("texts", name)
    return F.expr(FIELD_TYPES[field_type].format(kind=kind_sql, text=text_sql))


def typed_fields(field_types: Mapping[str, str]) -> list[Column]:
    """Return one column per field, named and typed according to ``field_types``."""
    return [
        field_value(name, field_type).alias(name)
        for name, field_type in field_types.items()
    ]


def source_texts(field_types: Mapping[str, str]) -> Column:
    """Map lowercased field names to raw text for values that do not round-trip through a cast.

    This covers numbers with leading zeros or more precision than a double, and values whose kind
    does not match the column type.
    """

    def build_map_entry(name: str, field_type: str) -> Column:
        raw = field_value(name, "text")
        round_tripped = field_value(name, field_type).cast("string")
        return F.when(
            ~round_tripped.eqNullSafe(raw), F.struct(F.lower(F.lit(name)), raw)
        )

    non_text_types = {
        name: dtype for name, dtype in field_types.items() if dtype != "text"
    }
    entries = F.array_compact(
        F.array(*(build_map_entry(*item) for item in non_text_types.items()))
    )
    return F.map_from_entries(entries.cast("array<struct<name string, text string>>"))


def all_fields() -> Column:
    """Return a record's fields as structs of ``name``, ``key``, ``kind`` and ``text``."""
    fields = F.arrays_zip("names", "keys", "kinds", "texts")
    return fields.cast(
        "array<struct<name string, key string, kind string, text string>>"
    )


def _field_lookup_sql(array_col: str, name: str) -> str:
    # Field names come from the data, so hex-encode them to prevent SQL injection.
    key_sql = f"lower(CAST(X'{name.encode().hex()}' AS string))"
    return f"get({array_col}, CAST(array_position(keys, {key_sql}) AS int) - 1)"


def _field_kind_sql(name: str) -> str:
    return f"coalesce({_field_lookup_sql('kinds', name)}, {CSV_KIND.format(text=_field_lookup_sql('texts', name))})"


def _split_csv(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        content, after_quote = (
            F.regexp_extract(field, QUOTED_FIELD, group) for group in (1, 2)
        )
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(
            field.startswith('"'), F.concat(unescaped, after_quote)
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _lower_case(names: Column | str) -> Column:
    return F.transform(names, lambda name: F.lower(name))


def _parse_csv_records(files_df: DataFrame) -> DataFrame:
    body = F.ltrim("body", F.lit(BYTE_ORDER_MARK))
    lines = F.array_remove(F.regexp_extract_all(body, F.lit(CSV_RECORD), 1), "")
    # Split inside the generator so that downstream filters do not re-evaluate the split.
    records = F.transform(
        F.slice("lines", 2, F.size("lines")),
        lambda record: F.struct(
            record.alias("record"), _split_csv(record).alias("texts")
        ),
    )
    record = F.col("record")
    reject_reason = F.when(
        record.contains('"') & is_full_match(record, UNCLOSED_RECORD),
        "quote never closes",
    ).when(F.size("texts") != F.size("names"), "field count differs from the header")
    return (
        files_df.select(*FILE_COLUMNS, lines.alias("lines"))
        .withColumn("names", _split_csv(F.get("lines", 0)))
        .withColumn("keys", _lower_case("names"))
        .select(*FILE_COLUMNS, "names", "keys", F.inline(records))
        .withColumn("reject_reason", reject_reason)
    )


def _parse_jsonl_records(files_df: DataFrame) -> DataFrame:
    lines = F.array_remove(
        F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    records = F.transform(
        lines,
        lambda line: F.struct(
            line.alias("record"), json_fields(parse_json(line)).alias("fields")
        ),
    )
    names = F.map_keys("fields")
    values = F.map_values("fields")
    return files_df.select(*FILE_COLUMNS, F.inline(records)).select(
        *FILE_COLUMNS,
        "record",
        names.alias("names"),
        _lower_case(names).alias("keys"),
        F.transform(values, json_kind).alias("kinds"),
        values.cast("array<string>").alias("texts"),
        F.when(F.col("fields").isNull(), "not one JSON object").alias("reject_reason"),
    )
