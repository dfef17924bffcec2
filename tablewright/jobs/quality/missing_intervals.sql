-- The elapsed days or hours for which a feed has no rows.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), elapsed AS (
    SELECT range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) AS all_days,
           range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01 06:00:00', INTERVAL 1 HOUR) AS all_hours
), expected AS (
    SELECT 'raw_orders' AS table_name, site, unnest(all_days) AS interval_start
    FROM elapsed, (SELECT DISTINCT site FROM cur_orders WHERE site IS NOT NULL)
    UNION ALL
    SELECT 'weather_readings', site, unnest(all_hours) FROM elapsed, (SELECT DISTINCT site FROM weather_readings)
    UNION ALL SELECT 'raw_subscriptions', NULL, unnest(all_days) FROM elapsed
)
SELECT * FROM expected
EXCEPT SELECT 'raw_orders', site, order_date::DATE FROM cur_orders
EXCEPT SELECT 'weather_readings', site, date_trunc('hour', observed_at) FROM weather_readings
EXCEPT SELECT 'raw_subscriptions', NULL, snapshot_date FROM raw_subscriptions
