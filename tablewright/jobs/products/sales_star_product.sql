-- Every order line with its day, customer segment and product.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT DISTINCT * FROM raw_order_lines)
SELECT l.order_id, line_no, order_date::DATE::TIMESTAMP AS order_day,
       sha256(coalesce(length(customer_tier) || ':' || customer_tier, '-')
              || coalesce(length(region) || ':' || region, '-')
              || coalesce(length(channel) || ':' || channel, '-')) AS segment_key,
       customer_tier, region, channel, l.product_id, product_type, quantity,
       round(quantity::DECIMAL(10, 0) * unit_price::DECIMAL(28, 2) * (1 - coalesce(discount_rate, 0)), 2)
           ::DECIMAL(38, 2) AS net_amount
FROM lines l
LEFT JOIN cur_orders o ON o.order_id = l.order_id
LEFT JOIN cur_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = l.product_id
