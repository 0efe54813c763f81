"""DuckDB reference queries over the raw tables, used by the tests to verify the reports."""

from voltlake.models.sql import (
    CHARGING_STATION_UTILIZATION,
    CUSTOMER_LIFETIME_VALUE,
    CUSTOMER_SEGMENTATION,
    ENRICHED_SALES,
    SALES_WITH_RATINGS,
    VEHICLE_HEALTH_ANALYSIS,
    VEHICLE_USAGE,
)


def _build_dashboard_sql(country_filter: str, status_filter: str) -> str:
    return f"""
    WITH spend AS ({CUSTOMER_LIFETIME_VALUE}),
         sites AS (FROM ({CHARGING_STATION_UTILIZATION}) WHERE {country_filter})
    SELECT 'total_revenue' AS chart, NULL::VARCHAR AS label, sum(total_spent) AS value FROM spend
    UNION ALL SELECT 'customer_count', NULL, count(*) FROM spend
    UNION ALL SELECT 'top_customers', first_name, sum(total_spent) FROM spend GROUP BY 2
    UNION ALL SELECT 'payment_methods', payment_method, count(*) FROM ({ENRICHED_SALES}) GROUP BY 2
    UNION ALL SELECT 'sessions_by_city', city, sum(total_sessions) FROM sites GROUP BY 2
    UNION ALL
    SELECT 'energy_by_type', station_type, sum(total_energy_consumed) FROM sites GROUP BY 2
    UNION ALL
    SELECT 'fleet_health', health_status, count(*) FROM ({VEHICLE_HEALTH_ANALYSIS})
    WHERE {status_filter} GROUP BY 2
    UNION ALL
    SELECT 'customers_by_state', state, count(*) FROM ({CUSTOMER_SEGMENTATION})
    WHERE {country_filter} GROUP BY 2
    """


DASHBOARD_CHARTS = _build_dashboard_sql("true", "true")

DASHBOARD_FILTERED = _build_dashboard_sql(
    "country IN ('Velmora', 'Ostrevia')", "health_status = 'Needs Attention'"
)

DASHBOARD_TIME_CHARTS = f"""
WITH sales AS (FROM ({ENRICHED_SALES}) WHERE payment_method IN ('Financing', 'Lease')),
     sessions AS (FROM charging_sessions JOIN stations ON stations.id = station_id
                  WHERE country IN ('Velmora', 'Ostrevia'))
FROM (
    SELECT 'revenue_by_model' AS chart, 'P1M' AS grain,
           date_trunc('month', sale_date)::TIMESTAMP AS bucket, vehicle_model AS label,
           sum(sale_price) AS value
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'sales_count', 'P1W', date_trunc('week', sale_date), NULL, count(*)
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'energy_by_type', 'P1D', start_time::DATE, station_type, sum(energy_consumed_kwh)
    FROM sessions GROUP BY ALL
    UNION ALL
    SELECT 'sessions_by_city', 'P3M', date_trunc('quarter', start_time), city, count(*)
    FROM sessions GROUP BY ALL
)
WHERE bucket IS NOT NULL
"""

BUSIEST_CITIES_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY sum(total_sessions) DESC, city NULLS LAST)::INT AS position,
       city, sum(total_sessions)::BIGINT AS total_sessions, count(*) OVER () AS total_rows
FROM ({CHARGING_STATION_UTILIZATION})
GROUP BY city
QUALIFY position <= 20
"""

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id, first_name, email)::INT
           AS position,
       customer_id, first_name, total_spent, total_transactions
FROM ({CUSTOMER_LIFETIME_VALUE})
QUALIFY position <= 10
"""

TOP_VEHICLES = f"""
SELECT row_number() OVER (ORDER BY total_sales DESC, vehicle_id, model_name, model_type, year)::INT
           AS position,
       model_name, total_sales, average_rating
FROM ({VEHICLE_USAGE})
QUALIFY position <= 10
"""

TOP_STATIONS = f"""
SELECT row_number() OVER (ORDER BY total_sessions DESC, station_id, city, country,
                                   station_type)::INT AS position,
       station_id, city, total_sessions, total_energy_consumed
FROM ({CHARGING_STATION_UTILIZATION})
QUALIFY position <= 10
"""

SALES_BY_PAYMENT_METHOD = f"""
WITH enriched AS ({ENRICHED_SALES})
SELECT payment_method, count(*) AS sale_count, sum(sale_price) AS total_sales,
       avg(sale_price) AS average_price,
       (SELECT avg(sale_price) FROM enriched) AS overall_average_price
FROM enriched
GROUP BY payment_method
"""

SALES_BY_VEHICLE_MODEL = f"""
SELECT vehicle_model, count(*) AS sale_count, sum(sale_price) AS revenue
FROM ({ENRICHED_SALES})
GROUP BY ALL
"""

PRICE_VS_RATING = f"""
SELECT vehicle_model, sale_price, max(average_rating) AS average_rating, count(*) AS points
FROM ({SALES_WITH_RATINGS}) rated
WHERE sale_price IS NOT NULL AND rated.average_rating IS NOT NULL
GROUP BY ALL
"""

CUSTOMERS_BY_COUNTRY = f"""
SELECT country, count(*) AS customer_count FROM ({CUSTOMER_SEGMENTATION}) GROUP BY ALL
"""

VEHICLES_BY_YEAR = """
SELECT manufacturingyear AS manufacturing_year, count(*) AS readings,
       count(DISTINCT vehicleid) AS vehicle_count
FROM vehicle_health
GROUP BY ALL
"""

VEHICLES_NEEDING_ATTENTION = f"""
SELECT * EXCLUDE (health_status) FROM ({VEHICLE_HEALTH_ANALYSIS})
WHERE health_status = 'Needs Attention'
"""

COMMON_HEALTH_ISSUES = """
SELECT alert ->> '$.type' AS alert_type, count(*) AS alert_count,
       count(DISTINCT vehicleid) AS vehicle_count
FROM (
    SELECT vehicleid, unnest(json_extract(if(json_valid(alerts), alerts, '[]'), '$[*]')) AS alert
    FROM vehicle_health
)
WHERE json_type(alert, '$.type') = 'VARCHAR'
GROUP BY ALL
"""

SESSIONS_BY_TIME_GRAIN = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, date_trunc('{unit}', start_time)::TIMESTAMP AS bucket,
           count(*) AS sessions, sum(energy_consumed_kwh) AS total_energy,
           avg(session_duration) AS average_duration
    FROM charging_sessions
    WHERE start_time IS NOT NULL
    GROUP BY bucket
    """
    for grain, unit in zip(
        ("PT1S", "PT1M", "PT1H", "P1D", "P1W", "P1M", "P3M", "P1Y"),
        ("second", "minute", "hour", "day", "week", "month", "quarter", "year"),
    )
)

SALES_PROFILE = f"WITH enriched AS ({ENRICHED_SALES})" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count,
           count(DISTINCT {column}) AS distinct_count,
           min(sale_date) FILTER ({column == "sale_date"}) AS earliest,
           max(sale_date) FILTER ({column == "sale_date"}) AS latest
    FROM enriched
    """
    for column in (
        "sale_id",
        "sale_date",
        "sale_price",
        "payment_method",
        "customer_name",
        "vehicle_model",
    )
)
