-- Weekly order measures per site, each with its own filters.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT date_trunc('week', order_date)::TIMESTAMP AS order_week, site, count(*) AS total_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       (sum(amount) FILTER (status = 'completed'))::DECIMAL(28, 2) AS completed_revenue,
       (sum(amount) FILTER (status = 'completed' AND amount >= 100 AND product_type = 'tools'))::DECIMAL(28, 2)
           AS large_tool_revenue
FROM cur_orders LEFT JOIN raw_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
