-- Each order's fresh weather reading, from the first run that had one.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), fresh AS (
    SELECT order_id, CASE WHEN w.loaded_at < TIMESTAMP '2024-05-01' THEN 1 ELSE 2 END AS run_no,
           observed_at, temperature_c, conditions
    FROM cur_orders o
    JOIN weather_readings w ON w.site = o.site AND observed_at BETWEEN order_date - INTERVAL 1 HOUR AND order_date
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_no, observed_at DESC) = 1
)
SELECT order_id, CASE WHEN run_no IS NULL THEN 'deferred' ELSE 'enriched' END AS outcome,
       run_no, observed_at, temperature_c, conditions
FROM cur_orders LEFT JOIN fresh USING (order_id)
