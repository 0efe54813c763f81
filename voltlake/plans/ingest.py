"""Ingestion job that loads landed files of every supported format into the bronze layer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.catalog import Tables
from voltlake.history.loads import MAIN_BRANCH
from voltlake.lake import CONVERTED, Lake
from voltlake.models.silver import PARSERS, unreadable_values
from voltlake.operators.joins import union_all
from voltlake.sources.bronze import REJECTS, Sync, sync_feeds
from voltlake.sources.convert import convert_json_arrays
from voltlake.sources.feeds import FEEDS, conform_to_schema, unreadable_fields

log = logging.getLogger(__name__)


def ingest(
    lake: Lake,
    files_df: DataFrame,
    branch: str = MAIN_BRANCH,
    convert: bool = False,
    rediscover: bool = False,
) -> Sync:
    """Sync CSV and JSON Lines files to bronze, plus JSON array files if ``convert`` is set.

    Files that fail conversion are listed in their feed's rejected records.
    """
    if not convert:
        return sync_feeds(files_df, lake.bronze, branch, rediscover)
    conversion = convert_json_arrays(files_df, lake.path(CONVERTED))
    if rejected_count := conversion.rejects().count():
        log.warning(
            "%d JSON files were not converted; see the bronze table %s",
            rejected_count,
            REJECTS,
        )
    files_df = files_df.unionByName(conversion.landed())
    return sync_feeds(files_df, lake.bronze, branch, rediscover, conversion.rejects())


def find_unparseable_values(synced_feeds: Tables) -> DataFrame:
    """Return the raw values in one or more synced feeds that silver cannot parse and nulls out."""

    def find_parse_failures(feed: str) -> DataFrame:
        failures_df = unreadable_fields(synced_feeds[feed], feed)
        if feed in PARSERS:
            failures_df = failures_df.unionByName(
                unreadable_values(conform_to_schema(synced_feeds[feed], feed), feed)
            )
        return failures_df.select(F.lit(feed).alias("feed"), "*")

    return union_all(
        find_parse_failures(feed) for feed in FEEDS if feed in synced_feeds
    )
