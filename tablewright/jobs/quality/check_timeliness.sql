-- The age of each site's newest order at the reporting time.
SELECT site, max(order_date) FILTER (order_date <= TIMESTAMP '2024-07-01 06:00:00') AS newest_order_at,
       max(loaded_at) AS last_loaded_at,
       (epoch_us(TIMESTAMP '2024-07-01 06:00:00') - epoch_us(newest_order_at)) // 1000000 AS age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'no_data' WHEN age_seconds > 172800 THEN 'fail'
            WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS check_status
FROM raw_orders
WHERE loaded_at < TIMESTAMP '2024-07-01 06:00:00'
GROUP BY 1
