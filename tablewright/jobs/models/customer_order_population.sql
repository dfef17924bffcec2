-- Whether each customer has orders and subscriptions, and whether their order flag is right.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), marked AS (
    SELECT customer_id,
           EXISTS (SELECT 1 FROM cur_orders o WHERE o.customer_id = c.customer_id) AS has_ordered,
           EXISTS (SELECT 1 FROM raw_subscriptions s WHERE s.customer_id = c.customer_id) AS has_subscription,
           order_flag
    FROM cur_customers c
)
SELECT *, CASE order_flag WHEN 'Y' THEN has_ordered WHEN 'N' THEN NOT has_ordered ELSE false END AS flag_agrees
FROM marked
