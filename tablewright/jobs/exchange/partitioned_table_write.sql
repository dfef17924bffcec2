-- Orders, customers and revenue per month and site.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT date_trunc('month', order_date)::DATE AS order_month, site, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM cur_orders
GROUP BY 1, 2
