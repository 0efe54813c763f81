"""DuckDB reference queries over the raw tables, used to verify the load history jobs in tests."""

from voltlake.models.sql import CUSTOMER_LIFETIME_VALUE, PRICE

LOAD_AUDIT = """
SELECT load_id, branch, loaded_at, author, message,
       lag(load_id) OVER (PARTITION BY branch ORDER BY loaded_at, load_id) AS parent_id,
       row_number() OVER (PARTITION BY branch ORDER BY loaded_at DESC, load_id DESC)::INT
           AS position,
       position = 1 AS is_current,
       (SELECT count(*) FROM sales_history h WHERE h.load_id = l.load_id) AS row_count
FROM load_log l
WHERE table_name = 'sales'
"""

# `age` ranks loads by recency, starting at 1 for the latest.
MAIN_SALES_LOADS = f"""
SELECT load_id, loaded_at, row_count, position AS age FROM ({LOAD_AUDIT}) WHERE branch = 'main'
"""

SALES_AS_OF = f"""
SELECT * FROM sales_history
WHERE load_id = (SELECT arg_min(load_id, age) FROM ({MAIN_SALES_LOADS})
                 WHERE loaded_at <= TIMESTAMP '2024-12-15 14:30:00')
"""


def _branch_lifetime_value_sql(branch: str) -> str:
    return f"""(
    WITH chosen AS (
        SELECT load_id FROM ({LOAD_AUDIT})
        WHERE is_current AND branch IN ('{branch}', 'main')
        ORDER BY branch = 'main' LIMIT 1
    ), vehicle_sales AS (FROM sales_history SEMI JOIN chosen USING (load_id))
    SELECT '{branch}' AS branch, (FROM chosen) AS load_id, *
    FROM ({CUSTOMER_LIFETIME_VALUE})
    WHERE EXISTS (FROM chosen)
    )"""


LIFETIME_VALUE_ON_BRANCH = f"{_branch_lifetime_value_sql('dev')} UNION ALL {_branch_lifetime_value_sql('hotfix')}"

BRANCH_HEADS = """
SELECT table_name, branch, count(*) OVER (PARTITION BY table_name, branch) AS load_count,
       load_id AS head_load_id, loaded_at, author,
       (SELECT count(*) FROM sales_history h WHERE h.load_id = l.load_id) AS kept_rows
FROM load_log l
QUALIFY row_number() OVER (PARTITION BY table_name, branch
                           ORDER BY loaded_at DESC, load_id DESC) = 1
"""


def _changed_column_sql(column: str) -> str:
    def distinct_values_sql(age: int) -> str:
        return f"list_sort(list(DISTINCT [{column}]) FILTER (age = {age}))"

    return f"if({distinct_values_sql(1)} IS DISTINCT FROM {distinct_values_sql(2)}, '{column}', NULL)"


_SALE_COLUMNS = (
    "customer_id",
    "vehicle_id",
    "sale_date",
    "sale_price",
    "payment_method",
)

SALES_LOAD_DIFFERENCES = f"""
SELECT id, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                ELSE 'changed' END AS change,
       old_rows, new_rows, if(change = 'changed', names, NULL) AS changed_columns
FROM (
    SELECT id, count(*) FILTER (age = 2) AS old_rows, count(*) FILTER (age = 1) AS new_rows,
           concat_ws(',', {", ".join(map(_changed_column_sql, _SALE_COLUMNS))}) AS names
    FROM (SELECT *, json_array({", ".join(_SALE_COLUMNS)})::VARCHAR AS content FROM sales_history)
    JOIN ({MAIN_SALES_LOADS}) USING (load_id)
    WHERE age <= 2
    GROUP BY id
    HAVING list_sort(list(content) FILTER (age = 1))
           IS DISTINCT FROM list_sort(list(content) FILTER (age = 2))
)
"""

RESTORED_SALES = f"""
SELECT load_id AS restored_from, * EXCLUDE (load_id) FROM sales_history
WHERE load_id = (SELECT load_id FROM ({MAIN_SALES_LOADS}) WHERE age = 2)
"""

BRANCH_PROMOTIONS = f"""
WITH judged AS (
    SELECT branch, load_id, row_count, row_count - count(customer_id) AS missing_customers,
           row_count - count({PRICE}) AS missing_prices, min({PRICE}) AS min_price,
           coalesce(missing_customers + missing_prices = 0 AND min_price >= 0, false) AS promoted
    FROM ({LOAD_AUDIT}) LEFT JOIN sales_history USING (load_id)
    WHERE is_current AND branch <> 'main'
    GROUP BY 1, 2, 3
)
SELECT *, coalesce(arg_max(row_count, branch) FILTER (promoted) OVER (ORDER BY branch),
                   (SELECT row_count FROM ({MAIN_SALES_LOADS}) WHERE age = 1), 0) AS main_rows_after
FROM judged
"""
