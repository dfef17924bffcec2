-- Daily revenue per site, each day as the first run after its end saw it.
WITH runs(first_day, run_at) AS (
    VALUES (DATE '2024-01-01', TIMESTAMP '2024-03-01 06:00:00'),
           (DATE '2024-03-01', TIMESTAMP '2024-05-01 06:00:00'),
           (DATE '2024-05-01', TIMESTAMP '2024-07-01 06:00:00')
), seen AS (
    SELECT * FROM runs JOIN raw_orders ON loaded_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, order_id ORDER BY updated_at DESC) = 1
)
SELECT order_date::DATE::TIMESTAMP AS order_day, site, count(*) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue, run_at
FROM seen
WHERE order_date >= first_day AND order_date < run_at::DATE
GROUP BY 1, 2, 5
