"""Impact analysis: how merging a bronze branch into main would change the gold tables."""

from collections.abc import Callable, Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.catalog import Tables
from voltlake.history.loads import MAIN_BRANCH, current_loads
from voltlake.lake import Lake
from voltlake.models.gold import GOLD_KEYS, GOLD_MODELS
from voltlake.models.model import build_lazy_layer
from voltlake.models.silver import SILVER_MODELS
from voltlake.operators.changes import ADDED, CHANGED, REMOVED, diff_rows
from voltlake.runtime import run_concurrently, materialize, create_small_dataframe

# The layer in a branch's lake version that stores its diff against main.
IMPACT_LAYER = "impact"
IMPACT_SCHEMA = (
    "branch string, table_name string, main_rows bigint, branch_rows bigint, "
    "added bigint, removed bigint, changed bigint"
)


def compute_branch_impact(
    lake: Lake,
    load_log_df: DataFrame,
    read_bronze: Callable[[Mapping[str, int]], Tables],
) -> DataFrame:
    """Write each branch's row-level gold diff against main and return the change counts.

    ``read_bronze`` returns the feeds as of the given loads from ``load_log_df``. Main's gold tables
    are materialized once in scratch space. A branch's table is built only if one of its source
    feeds is at a different load than on main. Production tables are neither read nor written.
    """
    spark = lake.spark
    branches = sorted(
        {row.branch for row in load_log_df.select("branch").distinct().collect()}
        | {MAIN_BRANCH}
    )
    loads = dict(
        zip(
            branches,
            run_concurrently(spark, lambda b: current_loads(load_log_df, b), branches),
        )
    )
    branches.remove(MAIN_BRANCH)

    def build_gold_table(branch: str, table: str) -> DataFrame:
        return GOLD_MODELS[table].build(
            build_lazy_layer(SILVER_MODELS, read_bronze(loads[branch]))
        )

    def materialize_main_table(table: str) -> tuple[DataFrame, int]:
        df = materialize(build_gold_table(MAIN_BRANCH, table))
        return df, df.count()

    tables = list(GOLD_MODELS) if branches else []
    baselines = dict(
        zip(tables, run_concurrently(spark, materialize_main_table, tables))
    )

    def diff_against_main(branch_and_table: tuple[str, str]) -> dict:
        branch, table = branch_and_table
        main_df, main_rows = baselines[table]
        feeds = (
            feed
            for name in GOLD_MODELS[table].inputs
            for feed in SILVER_MODELS[name].inputs
        )
        inputs_differ = any(
            loads[branch].get(feed) != loads[MAIN_BRANCH].get(feed) for feed in feeds
        )
        dfs = (
            (main_df, build_gold_table(branch, table))
            if inputs_differ
            else (main_df.limit(0), main_df.limit(0))
        )
        diff_df = diff_rows(*dfs, GOLD_KEYS.get(table))
        stored_df = lake.version(branch).table(IMPACT_LAYER, table).replace(diff_df)
        counts = dict.fromkeys((ADDED, REMOVED, CHANGED), 0)
        counts |= (
            dict(stored_df.groupBy("change").agg(F.sum("copies")).collect())
            if inputs_differ
            else {}
        )
        row_counts = {
            "main_rows": main_rows,
            "branch_rows": main_rows + counts[ADDED] - counts[REMOVED],
        }
        return {"branch": branch, "table_name": table, **row_counts, **counts}

    summaries = run_concurrently(spark, diff_against_main, product(branches, tables))
    return create_small_dataframe(spark, summaries, IMPACT_SCHEMA)
