"""DuckDB reference queries that compute the expected output of the sync jobs for tests."""

from voltlake.history.sql import MAIN_SALES_LOADS
from voltlake.models.sql import SILVER_SALES

SALE_DELIVERIES = f"""
SELECT id, count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT sale_price) AS price_versions
FROM sales_history JOIN ({MAIN_SALES_LOADS}) USING (load_id)
GROUP BY id
"""

# Skipped rows never exceed the cursor, so it equals max(updated_at) over all earlier batches.
CHANGES_PAST_CURSOR = """
SELECT * EXCLUDE (stored_cursor)
FROM (
    SELECT *, (SELECT max(updated_at) FROM customer_updates earlier
               WHERE earlier.extracted_at < this.extracted_at) AS stored_cursor
    FROM customer_updates this
)
WHERE stored_cursor IS NULL OR updated_at > stored_cursor
"""

LATEST_CUSTOMER_UPDATES = """
SELECT * EXCLUDE (change_id, extracted_at), change_id
FROM customer_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
"""

UPSERTED_CUSTOMERS = f"""
SELECT * FROM ev_customers ANTI JOIN customer_updates USING (id)
UNION ALL BY NAME ({LATEST_CUSTOMER_UPDATES})
"""

SALES_BY_TIER_BEFORE_AFTER_SYNCS = f"""
WITH sales AS ({SILVER_SALES}),
     customers AS (
         SELECT *, row_number() OVER () AS listing
         FROM (SELECT 'before' AS moment, * FROM ev_customers
               UNION ALL BY NAME SELECT 'after' AS moment, * FROM ({UPSERTED_CUSTOMERS}))
     )
SELECT moment, country, loyalty_tier, count(DISTINCT listing) AS customers,
       count(customer_id) AS sales, sum(sale_price) AS revenue
FROM customers LEFT JOIN sales ON customer_id = customers.id
GROUP BY ALL
"""

BACKFILLED_CUSTOMERS = f"""
SELECT ev_customers.*, loyalty_tier
FROM ev_customers LEFT JOIN ({LATEST_CUSTOMER_UPDATES}) USING (id)
"""
