-- Customers, revenue, units and quotes by the customer's region and channel.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT DISTINCT * FROM raw_order_lines), facts AS (
    SELECT customer_id, 1 AS is_customer FROM cur_customers
    UNION ALL BY NAME SELECT customer_id, amount FROM cur_orders
    UNION ALL BY NAME SELECT customer_id, quantity FROM lines LEFT JOIN cur_orders USING (order_id)
    UNION ALL BY NAME SELECT customer_id, quote_id FROM price_quotes
)
SELECT region, channel, count(is_customer) AS customer_count, sum(amount)::DECIMAL(28, 2) AS total_revenue,
       sum(quantity)::BIGINT AS total_units, count(quote_id) AS total_quotes
FROM facts LEFT JOIN cur_customers USING (customer_id)
GROUP BY 1, 2
