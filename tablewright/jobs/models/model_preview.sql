-- The ten customers of highest revenue.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), totals AS (
    SELECT customer_id, count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue,
           max(order_date) AS last_order_at
    FROM cur_orders
    WHERE customer_id IS NOT NULL
    GROUP BY 1
)
SELECT customer_id, (row_number() OVER (ORDER BY total_revenue DESC, customer_id))::INT AS row_no,
       order_count, total_revenue, last_order_at
FROM totals
QUALIFY row_no <= 10
