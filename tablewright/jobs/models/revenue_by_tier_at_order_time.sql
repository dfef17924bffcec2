-- Monthly revenue by the customer's tier at the time of the order and now.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), history AS (
    SELECT customer_id, customer_tier, updated_at AS valid_from,
           lead(updated_at, 1, 'infinity') OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
    FROM (SELECT DISTINCT * FROM raw_customers)
)
SELECT date_trunc('month', order_date)::TIMESTAMP AS order_month, h.customer_tier AS tier_then,
       c.customer_tier AS tier_now, count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM cur_orders o
LEFT JOIN history h ON h.customer_id = o.customer_id AND order_date >= valid_from AND order_date < valid_to
LEFT JOIN cur_customers c ON c.customer_id = o.customer_id
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
