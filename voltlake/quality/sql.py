"""DuckDB reference queries over the raw tables, used by tests to verify the quality jobs."""

from voltlake.history.sql import MAIN_SALES_LOADS
from voltlake.models.sql import (
    GOLD_TABLES,
    SILVER_PRODUCT_REVIEWS,
    SILVER_SALES,
    SILVER_TABLES,
)

_TABLES = SILVER_TABLES | GOLD_TABLES

# Each metric query expects a table t with the checked column aliased as x.
_DUPLICATE_COUNT_SQL = (
    "SELECT count(*) FROM (SELECT x FROM t GROUP BY x HAVING count(x) > 1)"
)
_METRIC_QUERIES = {
    "row_count": "SELECT count(*) FROM t",
    "not_null": "SELECT count(*) FROM t WHERE x IS NULL",
    "missing_count": "SELECT count(*) FROM t WHERE coalesce(x::VARCHAR, '') = ''",
    "unique": _DUPLICATE_COUNT_SQL,
    "duplicate_count": _DUPLICATE_COUNT_SQL,
    "min": "SELECT min(x) FROM t",
    "max": "SELECT max(x) FROM t",
    "avg": "SELECT avg(x) FROM t",
}


def _check(
    table: str, metric: str, column: str = "", rule: str = "= 0", measure: str = ""
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{metric}' AS metric, '{column}' AS column_name, value,
           CASE WHEN value IS NULL THEN 'error' WHEN value {rule} THEN 'pass' ELSE 'fail' END
               AS outcome
    FROM (WITH t AS (SELECT {column or 1} AS x FROM ({_TABLES[table]}))
          SELECT ({measure or _METRIC_QUERIES[metric]})::DOUBLE AS value)
    """


def _union_all(*queries: str) -> str:
    return " UNION ALL ".join(queries)


def _build_key_tests_sql(keys: dict[str, str], *extra_tests: str) -> str:
    tests = [
        _check(table, test, keys[table])
        for table in keys
        for test in ("not_null", "unique")
    ]
    return f"""
    SELECT table_name, column_name, metric AS test, value::BIGINT AS failures, outcome
    FROM ({_union_all(*tests, *extra_tests)})
    """


SILVER_KEY_TESTS = _build_key_tests_sql(
    {
        "customers": "id",
        "sales": "id",
        "vehicles": "id",
        "stations": "id",
        "charging_sessions": "id",
        "product_reviews": "review_id",
    },
    _check("customers", "not_null", "email"),
    _check("sales", "not_null", "customer_id"),
    _check("product_reviews", "not_null", "customer_id"),
    _check("vehicle_health_logs", "not_null", "vehicle_id"),
    _check(
        "vehicles",
        "accepted_values",
        "model_name",
        measure="""SELECT count(DISTINCT x) FROM t
                   WHERE x NOT IN ('Zephrix', 'Marlune', 'Torvane', 'Oskelia', 'Brivette')""",
    ),
    _check(
        "vehicles",
        "accepted_values",
        "model_type",
        measure="""SELECT count(DISTINCT x) FROM t
                   WHERE x NOT IN ('Sedan', 'SUV', 'Hatchback', 'Coupe', 'Crossover')""",
    ),
    _check(
        "sales",
        "relationships",
        "customer_id",
        measure="SELECT count(x) FROM t ANTI JOIN ev_customers ON id = x",
    ),
)

GOLD_KEY_TESTS = _build_key_tests_sql(
    {
        "customers_gold": "customer_id",
        "customer_lifetime_value": "customer_id",
        "customer_segmentation": "customer_id",
        "enriched_sales": "sale_id",
        "vehicle_usage": "vehicle_id",
        "charging_station_utilization": "station_id",
    },
    _check("vehicle_health_analysis", "not_null", "vehicle_id"),
)

VALID_EMAIL = r"'[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+'"

SILVER_CHECK_RESULTS = _union_all(
    *(_check(table, "row_count", rule="> 0") for table in SILVER_TABLES),
    _check("customers", "duplicate_count", "id"),
    _check("vehicles", "duplicate_count", "id"),
    _check("stations", "duplicate_count", "id"),
    _check("charging_sessions", "duplicate_count", "id"),
    _check("product_reviews", "duplicate_count", "review_id"),
    _check("customers", "missing_count", "email"),
    _check("sales", "missing_count", "customer_id"),
    _check("sales", "missing_count", "sale_price"),
    _check("stations", "missing_count", "city"),
    _check("vehicle_health_logs", "missing_count", "vehicle_id"),
    _check(
        "customers",
        "invalid_count",
        "email",
        measure=f"SELECT count(*) FROM t WHERE x <> '' AND NOT regexp_full_match(x, {VALID_EMAIL})",
    ),
    _check("sales", "min", "sale_price", ">= 0"),
    _check("charging_sessions", "min", "energy_consumed_kwh", ">= 0"),
    _check("charging_sessions", "min", "cost", ">= 0"),
    _check("product_reviews", "min", "rating", ">= 1"),
    _check("product_reviews", "max", "rating", "<= 5"),
)

GOLD_CHECK_RESULTS = _union_all(
    *(
        _check(table, "row_count", rule="> 0")
        for table in GOLD_TABLES
        if table != "customers_gold"
    ),
    _check("customer_lifetime_value", "duplicate_count", "customer_id"),
    _check("customer_segmentation", "duplicate_count", "customer_id"),
    _check("enriched_sales", "duplicate_count", "sale_id"),
    _check("vehicle_usage", "duplicate_count", "vehicle_id"),
    _check("charging_station_utilization", "duplicate_count", "station_id"),
    _check("customer_lifetime_value", "avg", "total_spent", "> 0"),
    _check("customer_lifetime_value", "max", "total_transactions", "< 10000"),
    _check("vehicle_usage", "min", "total_sales", ">= 0"),
    _check("charging_station_utilization", "min", "total_sessions", ">= 0"),
    _check("charging_station_utilization", "min", "total_energy_consumed", ">= 0"),
    _check(
        "vehicle_health_analysis",
        "invalid_count",
        "health_status",
        measure="SELECT count(*) FROM t WHERE x NOT IN ('Healthy', 'Needs Attention')",
    ),
)

DRILL_RESULTS = _union_all(
    *(
        f"SELECT {check_no} AS check_no, table_name, value, outcome FROM ({_check(*check_args)})"
        for check_no, *check_args in (
            (1, "customers", "row_count", "", "> 1000000"),
            (2, "customers", "row_count", "", "= 999999"),
            (3, "sales", "min", "sale_price", "> 100000"),
            (4, "sales", "max", "sale_price", "< 100"),
            (5, "charging_sessions", "avg", "energy_consumed_kwh", "> 500"),
            (6, "charging_sessions", "row_count", "", "= 0"),
        )
    )
)

SALES_VOLUME_ANOMALY = f"""
SELECT *, CASE WHEN earlier_stddev = 0 AND row_count <> earlier_mean OR deviations > 3 THEN 'fail'
               WHEN deviations > 2 THEN 'warn' ELSE 'pass' END AS outcome
FROM (
    SELECT this.load_id, this.loaded_at, this.row_count, avg(earlier.row_count) AS earlier_mean,
           stddev_samp(earlier.row_count) AS earlier_stddev,
           abs(this.row_count - earlier_mean) / nullif(earlier_stddev, 0) AS deviations
    FROM ({MAIN_SALES_LOADS}) this LEFT JOIN ({MAIN_SALES_LOADS}) earlier ON earlier.age > this.age
    GROUP BY 1, 2, 3
)
"""

FEED_FRESHNESS = f"""
SELECT table_name, column_name, newest::TIMESTAMP AS newest,
       date_sub('second', newest::TIMESTAMP, TIMESTAMP '2025-01-01 09:00:00') AS age_seconds,
       CASE WHEN newest IS NULL THEN 'error' WHEN age_seconds > 86400 THEN 'fail'
            WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS outcome
FROM (
    SELECT 'charging_sessions', 'start_time', max(start_time) FROM charging_sessions
    UNION ALL SELECT 'customer_updates', 'updated_at', max(updated_at) FROM customer_updates
    UNION ALL SELECT 'vehicle_sales', 'sale_date', max(sale_date) FROM ({SILVER_SALES})
    UNION ALL
    SELECT 'product_reviews', 'reviewdate', max(review_date) FROM ({SILVER_PRODUCT_REVIEWS})
) feeds(table_name, column_name, newest)
"""

SHORT_FIVE_STAR_REVIEWS = f"""
SELECT * FROM ({SILVER_PRODUCT_REVIEWS}) WHERE rating = 5 AND length(review_text) < 10
"""

_REVIEWS_WITHOUT_PURCHASE = r"""
FROM product_reviews WHERE NOT EXISTS (
    FROM vehicle_sales s JOIN vehicles v ON v.id = s.vehicle_id
    WHERE model_name = vehiclemodel AND s.customer_id = try_cast(customerid AS BIGINT)
      AND regexp_full_match(customerid, ' *[+-]?\d+ *')
)
"""

CROSS_TABLE_CHECK_RESULTS = f"""
SELECT *, CASE WHEN failed_rows = 0 THEN 'pass' WHEN failed_rows > 0 THEN 'fail' ELSE 'error' END
              AS outcome
FROM (
    SELECT 'short_five_star' AS check_name, count(*) AS failed_rows,
           count(DISTINCT review_id) AS failed_keys
    FROM ({SHORT_FIVE_STAR_REVIEWS})
    UNION ALL
    SELECT 'review_without_purchase', count(*), count(DISTINCT reviewid) {_REVIEWS_WITHOUT_PURCHASE}
    UNION ALL
    SELECT 'session_at_closed_station', count(*), count(DISTINCT id)
    FROM charging_sessions
    SEMI JOIN stations s ON s.id = station_id AND operational_status IN ('Inactive', 'Planned')
    UNION ALL SELECT 'broken', NULL, NULL
)
"""

ORPHAN_SALES = f"""
SELECT * FROM ({SILVER_SALES}) s ANTI JOIN ev_customers c ON c.id = s.customer_id
WHERE customer_id IS NOT NULL
"""

ADVANCED_CHECK_RESULTS = f"""
WITH measured(check_no, value) AS (
    SELECT 1, NULL::DOUBLE
    UNION ALL SELECT 2, 0
    UNION ALL SELECT 4, count(*) FROM ({ORPHAN_SALES})
    UNION ALL SELECT 5, avg(energy_consumed_kwh) FROM charging_sessions
    UNION ALL SELECT 6, stddev_samp(energy_consumed_kwh) FROM charging_sessions
    UNION ALL SELECT 7, count(*) FROM ({SHORT_FIVE_STAR_REVIEWS})
    UNION ALL SELECT 8, avg(if(coalesce(city, '') = '', 100, 0)) FROM stations
    UNION ALL
    SELECT 9, avg(if(operational_status NOT IN ('', 'Active', 'Inactive', 'Maintenance', 'Planned'),
                     100, 0))
    FROM stations
    UNION ALL SELECT 10, count(*) FROM vehicle_health
    UNION ALL
    SELECT 11, 100 * count(*) FILTER (n > 1 AND vehicleid || model IS NOT NULL) / sum(n)
    FROM (SELECT vehicleid, model, count(*) AS n FROM vehicle_health GROUP BY ALL)
), latest AS (FROM ({SALES_VOLUME_ANOMALY}) ORDER BY loaded_at DESC, load_id DESC LIMIT 1)
SELECT check_no, value,
       CASE WHEN value IS NULL THEN 'error'
            WHEN CASE check_no WHEN 5 THEN value BETWEEN 10 AND 100 WHEN 6 THEN value < 50
                               WHEN 8 THEN value < 2 WHEN 9 THEN value < 1
                               WHEN 10 THEN value >= 1000 WHEN 11 THEN value < 100
                               ELSE value = 0 END THEN 'pass'
            WHEN check_no = 8 AND value < 5 THEN 'warn'
            ELSE 'fail' END AS outcome
FROM measured
UNION ALL SELECT 3, (SELECT deviations FROM latest), coalesce((SELECT outcome FROM latest), 'pass')
"""

_IS_DUPLICATE_ID = "count(id) OVER (PARTITION BY id) > 1"

QUARANTINE_REASONS = _union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{reason}' AS reason, count(*) AS row_count
        FROM (SELECT {condition} AS is_faulty FROM ({SILVER_TABLES[table]}))
        WHERE is_faulty
        HAVING row_count > 0
        """
        for table, reason, condition in (
            ("customers", "missing email", "coalesce(email, '') = ''"),
            (
                "customers",
                "invalid email",
                f"email <> '' AND email NOT SIMILAR TO {VALID_EMAIL}",
            ),
            ("customers", "repeated id", _IS_DUPLICATE_ID),
            ("sales", "missing customer", "customer_id IS NULL"),
            ("sales", "missing price", "sale_price IS NULL"),
            ("sales", "negative price", "sale_price < 0"),
            ("sales", "repeated id", _IS_DUPLICATE_ID),
            ("vehicles", "repeated id", _IS_DUPLICATE_ID),
            ("product_reviews", "rating out of range", "rating < 1 OR rating > 5"),
            (
                "product_reviews",
                "repeated review_id",
                _IS_DUPLICATE_ID.replace("id", "review_id"),
            ),
            ("stations", "missing city", "coalesce(city, '') = ''"),
            ("stations", "repeated id", _IS_DUPLICATE_ID),
            ("charging_sessions", "negative energy", "energy_consumed_kwh < 0"),
            ("charging_sessions", "negative cost", "cost < 0"),
            ("charging_sessions", "repeated id", _IS_DUPLICATE_ID),
            ("vehicle_health_logs", "missing vehicle", "coalesce(vehicle_id, '') = ''"),
        )
    )
)
