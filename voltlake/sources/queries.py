"""Ingestion jobs that read the ``feed_files`` table from a directory of raw tables.

Jobs that write output use the lake at ``lake_root``, or a temporary lake if it is omitted.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.datasets import Datasets
from voltlake.functions.literals import timestamp_ntz_literal
from voltlake.lake import CONVERTED, Lake
from voltlake.runtime import repartition_if_few_files
from voltlake.sources.convert import convert_json_arrays, with_field_counts
from voltlake.sources.feeds import CUSTOMER_FIELDS, HEALTH_FIELDS
from voltlake.sources.records import field_kind, field_value, parse_records, rejected
from voltlake.sources.schemas import discover_fields, schema_changes


def _read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(Datasets(spark, data_dir).read("feed_files"))


def json_arrays_to_jsonl(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    expected: Sequence[str] = (),
) -> DataFrame:
    """Convert JSON array files to JSON Lines and return the written lines with field counts."""
    target_dir = Lake.at(spark, lake_root).path(CONVERTED)
    conversion = convert_json_arrays(
        _read_feed_files(spark, data_dir), target_dir, expected
    )
    return with_field_counts(conversion.lines())


def discover_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's fields and types from all its files, with record and non-null counts."""
    fields = discover_fields(parse_records(_read_feed_files(spark, data_dir)))
    return fields.select("feed", "field_name", "data_type", "records", "non_null")


def feed_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that later files added, removed or retyped, with the action for each."""
    return schema_changes(parse_records(_read_feed_files(spark, data_dir)))


def rejected_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a sync would reject, with their source file and reject reason."""
    return rejected(parse_records(_read_feed_files(spark, data_dir)))
