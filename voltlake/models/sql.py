"""DuckDB reference queries for testing the models, written as plain joins over the raw tables."""

SALE_DATE = r"""
CASE WHEN regexp_full_match(sale_date, '\d\d?/\d\d?/\d{4}') AND sale_date NOT LIKE '%/0000'
     THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END
"""

PRICE = r"""
CASE WHEN regexp_full_match(sale_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(sale_price AS DOUBLE))
     THEN try_cast(sale_price AS DOUBLE) END
"""

SILVER_SALES = f"""
SELECT * REPLACE ({SALE_DATE} AS sale_date, {PRICE} AS sale_price) FROM vehicle_sales
"""

SILVER_PRODUCT_REVIEWS = r"""
SELECT customerid AS customer_id, reviewid AS review_id,
       CASE WHEN regexp_full_match(reviewdate, '\d{4}-\d\d-\d\d') AND reviewdate NOT LIKE '0000%'
            THEN try_cast(reviewdate AS DATE) END AS review_date,
       rating, trim(reviewtext, ' ') AS review_text, vehiclemodel AS vehicle_model
FROM product_reviews
"""

SILVER_VEHICLES = """
SELECT id, model_name, model_type, color, model_year AS year, driving_range AS range,
       battery_capacity, charging_time
FROM vehicles
"""

SILVER_VEHICLE_HEALTH_LOGS = """
SELECT vehicleid AS vehicle_id, model, manufacturingyear AS manufacturing_year, alerts,
       maintenancehistory AS maintenance_history
FROM vehicle_health
"""

SILVER_CUSTOMERS = "SELECT * FROM ev_customers"
SILVER_STATIONS = "SELECT * FROM stations"
SILVER_CHARGING_SESSIONS = "SELECT * FROM charging_sessions"

CUSTOMERS_GOLD = """
SELECT id AS customer_id, first_name, email, city, state, country,
       upper(replace(country, 'ß', 'ss')) AS country_code, concat(city, ', ', state) AS location
FROM ev_customers
"""

CUSTOMER_LIFETIME_VALUE = f"""
SELECT c.id AS customer_id, c.first_name, c.email, sum(s.sale_price) AS total_spent,
       count(s.id) AS total_transactions, avg(s.sale_price) AS average_transaction_value
FROM ev_customers c LEFT JOIN ({SILVER_SALES}) s ON s.customer_id = c.id
GROUP BY ALL
"""

CUSTOMER_SEGMENTATION = f"""
SELECT c.id AS customer_id, c.first_name, c.email, c.city, c.state, c.country,
       count(s.id) AS total_purchases, avg(s.sale_price) AS average_purchase_value,
       string_agg(DISTINCT v.model_name, ', ' ORDER BY v.model_name) AS preferred_models
FROM ev_customers c
LEFT JOIN ({SILVER_SALES}) s ON s.customer_id = c.id
LEFT JOIN vehicles v ON v.id = s.vehicle_id
GROUP BY ALL
"""

ENRICHED_SALES = f"""
SELECT s.id AS sale_id, sale_date, sale_price, payment_method, first_name AS customer_name,
       model_name AS vehicle_model
FROM ({SILVER_SALES}) s
LEFT JOIN ev_customers c ON c.id = s.customer_id
LEFT JOIN vehicles v ON v.id = s.vehicle_id
"""

VEHICLE_UNITS_SOLD = """
SELECT DISTINCT v.id AS vehicle_id, model_name, model_type, model_year AS year,
       (SELECT count(s.id) FROM vehicle_sales s WHERE s.vehicle_id = v.id) AS units_sold,
       (SELECT count(*) FROM product_reviews WHERE vehiclemodel = model_name) AS review_count,
       (SELECT avg(rating) FROM product_reviews WHERE vehiclemodel = model_name) AS average_rating
FROM vehicles v
"""

VEHICLE_USAGE = """
SELECT v.id AS vehicle_id, model_name, model_type, model_year AS year,
       count(s.id) AS total_sales, avg(rating) AS average_rating
FROM vehicles v
LEFT JOIN vehicle_sales s ON s.vehicle_id = v.id
LEFT JOIN product_reviews ON vehiclemodel = model_name
GROUP BY ALL
"""

CHARGING_STATION_UTILIZATION = """
SELECT stations.id AS station_id, city, country, station_type,
       count(charging_sessions.id) AS total_sessions, avg(session_duration) AS average_duration,
       sum(energy_consumed_kwh) AS total_energy_consumed
FROM stations LEFT JOIN charging_sessions ON charging_sessions.station_id = stations.id
GROUP BY ALL
"""

VEHICLE_HEALTH_ANALYSIS = f"""
SELECT *, if(length(alerts) > 10, 'Needs Attention', 'Healthy') AS health_status
FROM ({SILVER_VEHICLE_HEALTH_LOGS})
"""

CUSTOMER_VEHICLE_INSIGHTS = f"""
SELECT customer_id, spend.first_name, total_spent, total_transactions, state, country,
       preferred_models
FROM ({CUSTOMER_LIFETIME_VALUE}) spend JOIN ({CUSTOMER_SEGMENTATION}) USING (customer_id)
"""

SALES_WITH_RATINGS = f"""
SELECT sale_id, sale_date, sale_price, vehicle_model, customer_name, average_rating,
       total_sales AS model_total_sales
FROM ({ENRICHED_SALES}) LEFT JOIN ({VEHICLE_USAGE}) ON model_name = vehicle_model
"""

SALES_WITH_MODEL_RATINGS = f"""
WITH usage AS ({VEHICLE_USAGE})
SELECT sale_id, sale_date, sale_price, vehicle_model, customer_name,
       (SELECT max(average_rating) FROM usage WHERE model_name = vehicle_model) AS average_rating,
       (SELECT sum(total_sales)::BIGINT FROM usage WHERE model_name = vehicle_model)
           AS model_total_sales
FROM ({ENRICHED_SALES})
"""

STATION_PERFORMANCE = f"""
SELECT city, country, station_type, total_sessions, total_energy_consumed, average_duration,
       round(total_energy_consumed / total_sessions, 2) AS avg_energy_per_session
FROM ({CHARGING_STATION_UTILIZATION})
WHERE total_sessions > 0
"""

SILVER_TABLES = {
    "customers": SILVER_CUSTOMERS,
    "sales": SILVER_SALES,
    "vehicles": SILVER_VEHICLES,
    "product_reviews": SILVER_PRODUCT_REVIEWS,
    "stations": SILVER_STATIONS,
    "charging_sessions": SILVER_CHARGING_SESSIONS,
    "vehicle_health_logs": SILVER_VEHICLE_HEALTH_LOGS,
}

GOLD_TABLES = {
    "customers_gold": CUSTOMERS_GOLD,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "customer_segmentation": CUSTOMER_SEGMENTATION,
    "enriched_sales": ENRICHED_SALES,
    "vehicle_usage": VEHICLE_USAGE,
    "charging_station_utilization": CHARGING_STATION_UTILIZATION,
    "vehicle_health_analysis": VEHICLE_HEALTH_ANALYSIS,
}
