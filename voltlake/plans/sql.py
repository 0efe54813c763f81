"""DuckDB reference queries over the raw tables, used by tests to verify the refresh reports."""

from voltlake.datasets import BRONZE_DATASETS, HISTORY_DATASETS
from voltlake.models.sql import GOLD_TABLES, PRICE, SILVER_TABLES
from voltlake.quality.sql import GOLD_CHECK_RESULTS, SILVER_CHECK_RESULTS, VALID_EMAIL
from voltlake.sources.feeds import FEEDS


def _build_row_counts_sql(layer: str, table_queries: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({query})"
        for name, query in table_queries.items()
    )


_BRONZE_COUNTS = _build_row_counts_sql(
    "bronze", {feed: f"FROM {t}" for feed, t in BRONZE_DATASETS.items()}
)
_SILVER_COUNTS = _build_row_counts_sql("silver", SILVER_TABLES)
_GOLD_COUNTS = _build_row_counts_sql("gold", GOLD_TABLES)

LAYER_ROW_COUNTS = (
    f"{_BRONZE_COUNTS} UNION ALL {_SILVER_COUNTS} UNION ALL {_GOLD_COUNTS}"
)

SILVER_COLUMN_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, row_count, non_null_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({query}))
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null_count)
    """ for name, query in SILVER_TABLES.items())

GOLD_CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           coalesce(sum(({control_expr})::BIGINT), 0)::BIGINT AS control_total
    FROM ({GOLD_TABLES[name]})
    """
    for name, control_expr in {
        "customers_gold": "country_code IS NOT NULL",
        "customer_lifetime_value": "total_transactions",
        "customer_segmentation": "total_purchases",
        "enriched_sales": "customer_name IS NOT NULL",
        "vehicle_usage": "total_sales",
        "charging_station_utilization": "total_sessions",
        "vehicle_health_analysis": "health_status = 'Needs Attention'",
    }.items()
)

CHECK_OUTCOME_COUNTS = f"""
SELECT layer, table_name, count(*) FILTER (outcome = 'pass')::INT AS passed,
       count(*) FILTER (outcome = 'warn')::INT AS warned,
       count(*) FILTER (outcome = 'fail')::INT AS failed,
       count(*) FILTER (outcome = 'error')::INT AS errored,
       bool_and(bool_and(outcome = 'pass')) OVER (PARTITION BY layer) AS layer_passed
FROM (SELECT 'silver' AS layer, * FROM ({SILVER_CHECK_RESULTS})
      UNION ALL SELECT 'gold', * FROM ({GOLD_CHECK_RESULTS}))
GROUP BY layer, table_name
"""

GATED_REFRESH_STAGES = f"""
WITH tallies AS ({CHECK_OUTCOME_COUNTS}),
ran AS (
    FROM (
        SELECT layer, 'build_' || layer AS stage, 'succeeded' AS status,
               sum(row_count)::BIGINT AS rows_written
        FROM ({_SILVER_COUNTS} UNION ALL {_GOLD_COUNTS})
        GROUP BY layer
        UNION ALL BY NAME
        SELECT layer, 'check_' || layer AS stage, if(layer_passed, 'succeeded', 'failed') AS status,
               sum(passed)::INT AS checks_passed,
               sum(warned + failed + errored)::INT AS checks_failed
        FROM tallies
        GROUP BY layer, layer_passed
    )
    WHERE layer = 'silver' OR (SELECT bool_and(layer_passed) FROM tallies WHERE layer = 'silver')
)
SELECT stage_no, stage, coalesce(status, 'skipped') AS status, rows_written, checks_passed,
       checks_failed
FROM (VALUES (1, 'build_silver'), (2, 'check_silver'), (3, 'build_gold'), (4, 'check_gold'))
     stages(stage_no, stage)
LEFT JOIN ran USING (stage)
"""


def _build_valid_rows_cte(table: str, key: str, condition: str = "true") -> str:
    return f"""{table} AS (
        FROM (FROM {table} QUALIFY count({key}) OVER (PARTITION BY {key}) <= 1) WHERE {condition}
    )"""


# Inside the subquery, these CTEs shadow the raw tables so that only valid rows are read.
_VALID_TABLE_CTES = ", ".join(
    [
        _build_valid_rows_cte(
            "ev_customers", "id", f"regexp_full_match(email, {VALID_EMAIL})"
        ),
        _build_valid_rows_cte(
            "vehicle_sales", "id", f"customer_id IS NOT NULL AND {PRICE} >= 0"
        ),
        _build_valid_rows_cte("vehicles", "id"),
        _build_valid_rows_cte(
            "product_reviews", "reviewid", "coalesce(rating, 1) BETWEEN 1 AND 5"
        ),
        _build_valid_rows_cte("stations", "id", "city <> ''"),
        _build_valid_rows_cte(
            "charging_sessions", "id", "least(energy_consumed_kwh, cost, 0) = 0"
        ),
        "vehicle_health AS (FROM vehicle_health WHERE vehicleid <> '')",
    ]
)

QUARANTINED_REFRESH_TABLES = f"""
SELECT layer, table_name, kept.row_count,
       coalesce(source.row_count - kept.row_count, 0) AS quarantined_rows, layer_passed
FROM (
    WITH {_VALID_TABLE_CTES},
    verdicts AS (SELECT DISTINCT layer, layer_passed FROM ({CHECK_OUTCOME_COUNTS}))
    FROM ({_SILVER_COUNTS} UNION ALL {_GOLD_COUNTS}) JOIN verdicts USING (layer)
    WHERE layer = 'silver' OR (SELECT layer_passed FROM verdicts WHERE layer = 'silver')
) kept
LEFT JOIN ({_SILVER_COUNTS}) source USING (layer, table_name)
"""


def _build_load_id_sql(feed: str, branch_expr: str, as_of: str) -> str:
    return f"""(
    SELECT arg_max(load_id, (log.branch = {branch_expr}, loaded_at, load_id)) FROM load_log log
    WHERE table_name = '{feed}' AND log.branch IN ({branch_expr}, 'main') AND loaded_at <= '{as_of}'
    )"""


def _rewrite_query_for_version(
    query: str, branch_expr: str, as_of: str = "infinity"
) -> str:
    """Rewrite a query to read each raw table's load on the branch given by a SQL expression."""

    def build_load_cte(feed: str) -> str:
        dataset, id_column = HISTORY_DATASETS[feed]
        column_names = (column.split()[0] for column in FEEDS[feed].schema.split(", "))
        select_list = ", ".join(
            f"{id_column} AS id" if name == "id" else name for name in column_names
        )
        load_filter = f"load_id = {_build_load_id_sql(feed, branch_expr, as_of)}"
        return f"{BRONZE_DATASETS[feed]} AS (SELECT {select_list} FROM {dataset} WHERE {load_filter})"

    return f"WITH {', '.join(map(build_load_cte, FEEDS))} FROM ({query})"


def _build_column_totals_sql(
    version: str, branch_expr: str, as_of: str, layer: str, name: str, query: str
) -> str:
    feed = name.removesuffix("_logs") if layer == "silver" else ""
    return f"""
    SELECT '{version}' AS version, '{layer}' AS layer, '{name}' AS table_name, column_name,
           {_build_load_id_sql(feed, branch_expr, as_of)} AS load_id, row_count,
           figures.filled AS non_null_count, figures.total AS total
    FROM (
        UNPIVOT (
            SELECT count(*) AS row_count,
                   {{filled: count(COLUMNS(*)),
                     total: sum(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR),
                                   try_cast(COLUMNS(*)::VARCHAR AS DOUBLE)))}}
            FROM ({_rewrite_query_for_version(query, branch_expr, as_of)})
        ) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE figures
    )
    """


VERSION_COLUMN_TOTALS = " UNION ALL ".join(
    _build_column_totals_sql(*version, layer, name, query)
    for version in (
        ("dev", "'dev'", "infinity"),
        ("earlier", "'main'", "2024-12-15 14:30:00"),
    )
    for layer, table_queries in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES))
    for name, query in table_queries.items()
)


def build_branch_gold_sql(table: str, branch: str) -> str:
    """Return the SQL that builds a gold table from the latest loads on a branch."""
    return _rewrite_query_for_version(GOLD_TABLES[table], f"'{branch}'")
