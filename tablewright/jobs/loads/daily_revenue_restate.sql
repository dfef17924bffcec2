-- Daily revenue per site: current inside the restated range, and as of April outside it.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), april_orders AS (
    SELECT * FROM raw_orders WHERE loaded_at < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_date::DATE::TIMESTAMP AS order_day, site, count(*) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue, restated
FROM (SELECT *, true AS restated FROM cur_orders UNION ALL SELECT *, false FROM april_orders)
WHERE restated = (order_date::DATE BETWEEN DATE '2024-03-10' AND DATE '2024-04-14')
GROUP BY 1, 2, 5
