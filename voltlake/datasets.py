"""Schemas and readers for the raw Parquet tables used by the named queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltlake.catalog import LazyTables, Tables
from voltlake.history.loads import LOG_SCHEMA, read_at_load
from voltlake.models.gold import GOLD_MODELS
from voltlake.models.model import build_lazy_layer
from voltlake.models.silver import SILVER_MODELS
from voltlake.sources.feeds import FEEDS
from voltlake.sources.files import LANDED_SCHEMA

# Maps each feed to its bronze table.
BRONZE_DATASETS = {
    "customers": "ev_customers",
    "sales": "vehicle_sales",
    "vehicles": "vehicles",
    "product_reviews": "product_reviews",
    "stations": "stations",
    "charging_sessions": "charging_sessions",
    "vehicle_health": "vehicle_health",
}

# Maps each feed to its load history table and the name of its ID column in that table.
HISTORY_DATASETS = {
    "customers": ("retail_history", "id"),
    "sales": ("sales_history", "id"),
    "vehicles": ("vehicles_history", "id"),
    "product_reviews": ("retail_history", "id"),
    "charging_sessions": ("operations_history", "id"),
    "stations": ("operations_history", "station_id"),
    "vehicle_health": ("operations_history", "id"),
}


def _history_schema(dataset: str) -> str:
    feeds = (
        FEEDS[feed] for feed, (name, _) in HISTORY_DATASETS.items() if name == dataset
    )
    columns = dict.fromkeys(
        column for feed in feeds for column in feed.schema.split(", ")
    )
    return ", ".join(["load_id bigint", *columns])


SCHEMAS = {
    **{dataset: FEEDS[feed].schema for feed, dataset in BRONZE_DATASETS.items()},
    **{dataset: _history_schema(dataset) for dataset, _ in HISTORY_DATASETS.values()},
    "feed_files": LANDED_SCHEMA,
    "delivery_files": LANDED_SCHEMA,
    "customer_updates": (
        f"change_id bigint, {FEEDS['customers'].schema}, loyalty_tier string, "
        "updated_at timestamp_ntz, extracted_at timestamp_ntz"
    ),
    "load_log": LOG_SCHEMA,
    "review_lexicon": "word string, polarity int, is_negator boolean, is_stop boolean",
}


class Datasets:
    """Reader for ``<folder>/<name>.parquet`` tables, with lazily built silver and gold layers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.bronze = LazyTables(
            BRONZE_DATASETS, lambda feed: self.read(BRONZE_DATASETS[feed])
        )
        self.silver = build_lazy_layer(SILVER_MODELS, self.bronze)
        self.gold = build_lazy_layer(GOLD_MODELS, self.silver)

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def bronze_at(self, load_ids: Mapping[str, int]) -> Tables:
        """Return each feed's snapshot at the given load ID. Feeds without a load ID are empty."""

        def read_snapshot(feed: str) -> DataFrame:
            dataset, id_column = HISTORY_DATASETS[feed]
            df = read_at_load(self.read(dataset), load_ids.get(feed))
            columns = StructType.fromDDL(FEEDS[feed].schema).names
            return df.withColumn("id", df[id_column]).select(columns)

        return LazyTables(HISTORY_DATASETS, read_snapshot)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table using the schema inferred from its Parquet files."""
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
