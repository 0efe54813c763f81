"""Queries over a load history, which is two ordinary tables.

``history`` holds the rows of every full load under a ``load_id``, best as its partition column.
``log`` has one row per committed load. A load that is not logged does not count, and loads are
ordered by time, then id. The log grows with the number of loads and not with their size, so it is
safe to window over it or to fetch ids from it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.literals import timestamp_ntz_literal

MAIN_BRANCH = "main"
LOAD_ORDER = ("loaded_at", "load_id")
LOG_SCHEMA = (
    "load_id bigint, table_name string, branch string, loaded_at timestamp_ntz, "
    "author string, message string"
)


def filter_loads(log: DataFrame, table: str, branch: str | None = None) -> DataFrame:
    """The log entries of one table, on one branch or on all."""
    loads = log.filter(F.col("table_name") == table)
    return loads if branch is None else loads.filter(F.col("branch") == branch)


def is_committed(log: DataFrame, table: str, load_id: int) -> bool:
    """Whether this is a committed load of the table, on any branch."""
    return not filter_loads(log, table).filter(F.col("load_id") == load_id).isEmpty()


def get_latest_two_load_ids(
    log: DataFrame, table: str, branch: str = MAIN_BRANCH
) -> tuple[int | None, int | None]:
    """The ids of a branch's latest load and of the one before it; None for a missing one."""
    newest = filter_loads(log, table, branch).orderBy(*map(F.desc, LOAD_ORDER)).take(2)
    latest, previous, *_ = [load.load_id for load in newest] + [None, None]
    return latest, previous


def current_loads(
    log: DataFrame, branch: str = MAIN_BRANCH, as_of: datetime | None = None
) -> dict[str, int]:
    """Per table, the load that a reader of ``branch`` gets, now or at an earlier time.

    A table that has no load on the branch is read from main.
    """
    visible = log.filter(F.col("branch").isin(branch, MAIN_BRANCH))
    if as_of is not None:
        visible = visible.filter(F.col("loaded_at") <= timestamp_ntz_literal(as_of))
    preference = F.struct(F.col("branch") == branch, *LOAD_ORDER)
    return dict(
        visible.groupBy("table_name").agg(F.max_by("load_id", preference)).collect()
    )


def read_at_load(history: DataFrame, load_id: int | None) -> DataFrame:
    """The rows of one load, or none for None. The id is a constant, so other loads are skipped."""
    return history.filter(F.col("load_id") == F.lit(load_id))


def read_branch(
    history: DataFrame,
    log: DataFrame,
    table: str,
    branch: str = MAIN_BRANCH,
    as_of: datetime | None = None,
) -> DataFrame:
    """The table as a reader of ``branch`` gets it, now or at an earlier time."""
    return read_at_load(
        history, current_loads(filter_loads(log, table), branch, as_of).get(table)
    )


def with_row_counts(
    loads: DataFrame, history: DataFrame, name: str = "row_count"
) -> DataFrame:
    """Add the number of rows kept for each load, 0 if there are none."""
    sizes = history.groupBy("load_id").agg(F.count("*").alias(name))
    return (
        loads.join(sizes, "load_id", "left")
        .fillna(0, [name])
        .select(*loads.columns, name)
    )


def load_history(log: DataFrame, table: str) -> DataFrame:
    """A table's loads, each with its parent and its place on its branch, the newest being 1."""
    newest_first = Window.partitionBy("branch").orderBy(*map(F.desc, LOAD_ORDER))
    position = F.row_number().over(newest_first)
    return filter_loads(log, table).select(
        "load_id",
        "branch",
        "loaded_at",
        "author",
        "message",
        F.lead("load_id").over(newest_first).alias("parent_id"),
        position.alias("position"),
        (position == 1).alias("is_current"),
    )


def load_audit(history: DataFrame, log: DataFrame, table: str) -> DataFrame:
    """Who loaded a table when, with each load's parent and size."""
    return with_row_counts(load_history(log, table), history)


def branch_heads(log: DataFrame) -> DataFrame:
    """Every branch of every table, with its number of loads and the latest of them."""
    return (
        log.groupBy("table_name", "branch")
        .agg(
            F.count("*").alias("load_count"),
            F.max(F.struct(*LOAD_ORDER, "author")).alias("head"),
        )
        .select(
            "table_name",
            "branch",
            "load_count",
            "head.load_id",
            "head.loaded_at",
            "head.author",
        )
    )
