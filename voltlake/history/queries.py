"""Jobs over the ``sales_history`` and ``load_log`` tables in a raw data directory.

Jobs that publish loads write to a scratch store that extends the history without modifying it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.datasets import Datasets
from voltlake.history import loads, republish
from voltlake.history.store import Archive, LoadStore
from voltlake.models import gold, silver
from voltlake.operators.changes import compare_versions
from voltlake.operators.joins import union_all
from voltlake.runtime import create_scratch_dir, create_small_dataframe

SALES = "sales"
PROMOTION_SCHEMA = (
    "branch string, load_id bigint, row_count bigint, missing_customers bigint, "
    "missing_prices bigint, min_price double, promoted boolean, main_rows_after bigint"
)


def _read_history_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    datasets = Datasets(spark, data_dir)
    return datasets.read("sales_history"), datasets.read("load_log")


def _create_scratch_store(
    spark: SparkSession, history: DataFrame, log: DataFrame
) -> LoadStore:
    return LoadStore(
        spark,
        create_scratch_dir(spark, "loads"),
        archive=Archive(log, {SALES: history}),
    )


def sales_as_of(
    spark: SparkSession,
    data_dir: str,
    version: datetime | int = datetime(2024, 12, 15, 14, 30),
) -> DataFrame:
    """Read the sales table as of a timestamp on main, or at a specific load ID."""
    history, log = _read_history_and_log(spark, data_dir)
    if isinstance(version, datetime):
        return loads.read_branch(history, log, SALES, as_of=version)
    return loads.read_at_load(
        history, version if loads.is_committed(log, SALES, version) else None
    )


def lifetime_value_on_branch(
    spark: SparkSession, data_dir: str, branches: Sequence[str] = ("dev", "hotfix")
) -> DataFrame:
    """Compute customer lifetime value from each branch's sales snapshot."""
    history, log = _read_history_and_log(spark, data_dir)
    customers = Datasets(spark, data_dir).silver["customers"]

    def build_branch_model(branch: str) -> DataFrame:
        load_id = loads.current_loads(log, branch).get(SALES)
        sales = silver.sales(loads.read_at_load(history, load_id))
        lineage_cols = [
            F.lit(branch).alias("branch"),
            F.lit(load_id).cast("bigint").alias("load_id"),
        ]
        model = gold.customer_lifetime_value(customers, sales).select(
            *lineage_cols, "*"
        )
        return model.filter(F.col("load_id").isNotNull())

    return union_all(map(build_branch_model, branches))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sales load with its author, parent ID, row count and ``is_current`` flag."""
    return loads.load_audit(*_read_history_and_log(spark, data_dir), SALES)


def branch_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load and its retained row count for each table and branch."""
    history, log = _read_history_and_log(spark, data_dir)
    heads = loads.with_row_counts(loads.branch_heads(log), history, "kept_rows")
    return heads.withColumnRenamed("load_id", "head_load_id")


def compare_sales_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales added, removed or changed by the latest load on main."""
    history, log = _read_history_and_log(spark, data_dir)
    latest_df, previous_df = (
        loads.read_at_load(history, load_id).drop("load_id")
        for load_id in loads.get_latest_two_load_ids(log, SALES)
    )
    return compare_versions(previous_df, latest_df, "id")


def restore_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest sales load on main and return the restored table."""
    history, log = _read_history_and_log(spark, data_dir)
    _, previous_id = loads.get_latest_two_load_ids(log, SALES)
    if previous_id is None:
        return history.limit(0).withColumnRenamed("load_id", "restored_from")
    store = _create_scratch_store(spark, history, log)
    republish.restore_load(store, SALES, previous_id)
    return store.tables()[SALES].select(
        F.lit(previous_id).cast("bigint").alias("restored_from"), "*"
    )


def promote_sales_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to promote each non-main branch's sales to main in turn, and report the results."""
    store = _create_scratch_store(spark, *_read_history_and_log(spark, data_dir))

    def promote(branch: str) -> dict:
        load_id, scan_result = republish.promote_branch(store, SALES, branch)
        main_tables = store.tables()
        return {
            "branch": branch,
            "load_id": load_id,
            "row_count": scan_result.value("row_count"),
            "missing_customers": scan_result.value("missing_count", "customer_id"),
            "missing_prices": scan_result.value("missing_count", "sale_price"),
            "min_price": scan_result.value("min", "sale_price"),
            "promoted": scan_result.passed,
            "main_rows_after": (
                main_tables[SALES].count() if SALES in main_tables else 0
            ),
        }

    return create_small_dataframe(
        spark,
        map(promote, republish.list_non_main_branches(store, SALES)),
        PROMOTION_SCHEMA,
    )
