-- Online and retail customers with their orders, per segment and region.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), members AS (
    SELECT 'active_customers' AS segment, * FROM cur_customers WHERE status = 'Active'
    UNION ALL
    SELECT 'premium_customers', * FROM cur_customers WHERE customer_tier IN ('gold', 'platinum')
    UNION ALL
    SELECT 'active_premium', * FROM cur_customers WHERE status = 'Active' AND customer_tier IN ('gold', 'platinum')
)
SELECT segment, region, count(DISTINCT customer_id) AS customer_count, count(order_id) AS total_orders,
       sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM members LEFT JOIN cur_orders USING (customer_id)
WHERE channel IN ('Online', 'Retail')
GROUP BY 1, 2
