-- Daily revenue of January to April as July sees it, each day marked with the last run that had to write it.
WITH seen AS (SELECT * FROM raw_orders WHERE loaded_at < TIMESTAMP '2024-07-01 06:00:00'), orders AS (
    SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), stale AS (
    SELECT DISTINCT order_date::DATE AS stale_day FROM seen
    WHERE order_id IN (SELECT order_id FROM seen WHERE loaded_at >= TIMESTAMP '2024-05-01 06:00:00')
)
SELECT order_date::DATE::TIMESTAMP AS order_day, site, count(*) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue,
       if(stale_day IS NULL, TIMESTAMP '2024-05-01 06:00:00', TIMESTAMP '2024-07-01 06:00:00') AS run_at
FROM orders LEFT JOIN stale ON order_date::DATE = stale_day
WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2024-05-01'
GROUP BY 1, 2, 5
