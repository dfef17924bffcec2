-- Monthly revenue and orders by customer tier and region.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT date_trunc('month', order_date)::TIMESTAMP AS period_start, customer_tier, region,
       sum(amount)::DECIMAL(28, 2) AS total_revenue, count(*) AS order_count
FROM cur_orders LEFT JOIN cur_customers USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
