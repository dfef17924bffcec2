-- Quintiles of buyers by recency, frequency and revenue.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), totals AS (
    SELECT customer_id, max(order_date) AS last_order_at, count(*) AS order_count,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue
    FROM cur_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1
)
SELECT *, (ntile(5) OVER (ORDER BY last_order_at, customer_id))::INT AS recency_score,
       (ntile(5) OVER (ORDER BY order_count, customer_id))::INT AS frequency_score,
       (ntile(5) OVER (ORDER BY total_revenue, customer_id))::INT AS revenue_score
FROM totals
