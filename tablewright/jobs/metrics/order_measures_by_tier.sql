-- Order measures of all ten types by customer tier.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), tiers AS (
    SELECT customer_tier, count(*) AS total_orders, count(DISTINCT customer_id) AS buyer_count,
           sum(amount)::DECIMAL(28, 2) AS total_revenue, count(amount) AS priced,
           min(amount) AS min_amount, max(amount) AS max_amount, max(order_date) AS last_order_at,
           last(o.status ORDER BY order_date, order_id) FILTER (order_date IS NOT NULL) AS last_status,
           count(*) FILTER (amount < 0) > 0 AS has_negative
    FROM cur_orders o LEFT JOIN cur_customers USING (customer_id)
    GROUP BY 1
)
SELECT customer_tier, total_orders, buyer_count, total_revenue,
       (sign(total_revenue) * (((abs(total_revenue) * 20000)::HUGEINT + priced) // nullif(2 * priced, 0))
           * 0.0001)::DECIMAL(28, 4) AS avg_amount,
       min_amount, max_amount,
       (sign(total_revenue) * (((abs(total_revenue) * 20000)::HUGEINT + total_orders) // nullif(2 * total_orders, 0))
           * 0.0001)::DECIMAL(28, 4) AS avg_order_value,
       last_order_at, last_status, has_negative
FROM tiers
