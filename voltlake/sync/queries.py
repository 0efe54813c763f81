"""Jobs that run each sync mode over a directory of raw tables.

Each job writes its table to the lake at ``lake_root``, or to a temporary lake if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.datasets import Datasets
from voltlake.history.loads import MAIN_BRANCH, filter_loads
from voltlake.lake import SILVER, SYNCED, Lake
from voltlake.reporting import adhoc
from voltlake.runtime import checkpoint_rows, run_together
from voltlake.sync import modes
from voltlake.sync.keyed import CUSTOMER_VERSION_ORDER, KeyedTable

INCREMENT_SCHEMA = "table_name string, sync string, appended bigint, passed_over bigint"

SALES_BY_TIER = """
    WITH bought AS (
        SELECT customer_id, count(*) AS sales, sum(sale_price) AS revenue
        FROM silver_sales
        GROUP BY customer_id
    ), listed AS (
        SELECT id, country, loyalty_tier, count(*) AS listings
        FROM synced_customers
        GROUP BY id, country, loyalty_tier
    )
    SELECT country, loyalty_tier, sum(listings) AS customers,
           coalesce(sum(listings * sales), 0) AS sales, sum(listings * revenue) AS revenue
    FROM listed LEFT JOIN bought ON customer_id = id
    GROUP BY country, loyalty_tier
"""


def sync_append_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Append all main-branch sales loads to an audit table and return load statistics per sale."""
    datasets = Datasets(spark, data_dir)
    audit_table = Lake.at(spark, lake_root).table(SYNCED, "sales_audit")
    loads = filter_loads(datasets.read("load_log"), "sales", MAIN_BRANCH)
    return (
        modes.append_loads(audit_table, datasets.read("sales_history"), loads)
        .groupBy("id")
        .agg(
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count_distinct("sale_price").alias("price_versions"),
        )
    )


def sync_incremental_customers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Append customer changes newer than the cursor, logging appended/skipped counts per batch."""
    updates_df = Datasets(spark, data_dir).read("customer_updates")
    lake = Lake.at(spark, lake_root)
    table = lake.table(SYNCED, "customer_changes")
    for batch_label, batch_df in modes.iter_sync_batches(updates_df):
        counts = modes.append_incremental(table, batch_df, "updated_at")
        entry = {
            "table_name": "customer_changes",
            "sync": batch_label,
            **counts._asdict(),
        }
        lake.journal("increments", INCREMENT_SCHEMA).append([entry])
    return table.read(updates_df.schema)


def upsert_customers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert each sync batch into the customer table, keeping the latest version per customer."""
    datasets = Datasets(spark, data_dir)
    table = _init_customer_table(datasets, Lake.at(spark, lake_root))
    _merge_syncs(datasets, table)
    return table.read()


def sql_over_synced_tables(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    query: str = SALES_BY_TIER,
) -> DataFrame:
    """Query all layers before and after the customer syncs; return both results or an ``error``."""
    datasets = Datasets(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    table, _ = run_together(
        spark,
        lambda: _init_customer_table(datasets, lake),
        lambda: lake.table(SILVER, "sales").replace(datasets.silver["sales"]),
    )

    def run_query(phase: str) -> adhoc.QueryResult:
        def label_and_checkpoint(df: DataFrame) -> DataFrame:
            return checkpoint_rows(df.select(F.lit(phase).alias("moment"), "*"))

        return adhoc.try_run_query(spark, lake.tables(), query, label_and_checkpoint)

    before = after = run_query("before")
    if not before.error:
        _merge_syncs(datasets, table)
        after = run_query("after")
    return after.as_frame(spark) if after.error else before.rows.union(after.rows)


def _customer_columns(datasets: Datasets) -> list[str]:
    return [
        *datasets.bronze["customers"].columns,
        "loyalty_tier",
        *CUSTOMER_VERSION_ORDER,
    ]


def _init_customer_table(datasets: Datasets, lake: Lake) -> KeyedTable:
    empty_df = datasets.read("customer_updates").limit(0)
    customers_df = datasets.bronze["customers"].unionByName(
        empty_df, allowMissingColumns=True
    )
    table = KeyedTable(
        lake.spark, lake.path(SYNCED, "customers"), "id", CUSTOMER_VERSION_ORDER
    )
    table.start_with(customers_df.select(_customer_columns(datasets)))
    return table


def _merge_syncs(datasets: Datasets, table: KeyedTable) -> None:
    writer = table.exclusive()
    for batch_label, batch_df in modes.iter_sync_batches(
        datasets.read("customer_updates")
    ):
        writer.merge(batch_df.select(_customer_columns(datasets)), batch_label)


def backfill_new_column(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill existing customer records with columns newly added to the source schema."""
    datasets = Datasets(spark, data_dir)
    backfill = modes.backfill_new_columns(
        datasets.read_as_stored("ev_customers"),
        datasets.read_as_stored("customer_updates"),
        "id",
        CUSTOMER_VERSION_ORDER,
        sync_columns=("change_id", "updated_at", "extracted_at"),
    )
    return (
        Lake.at(spark, lake_root)
        .table(SYNCED, "backfilled_customers")
        .replace(backfill.rows)
    )
