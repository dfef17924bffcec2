-- Every current order with its customer and lead product.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, o.customer_id, o.product_id, order_date, amount, customer_tier, region, product_type,
       c.customer_id IS NOT NULL AS customer_found, p.product_id IS NOT NULL AS product_found
FROM cur_orders o
LEFT JOIN cur_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = o.product_id
