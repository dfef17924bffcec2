-- Whole orders per site and product type on their lines.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), typed AS (
    SELECT DISTINCT o.order_id, site, amount, product_type
    FROM cur_orders o
    LEFT JOIN raw_order_lines l ON l.order_id = o.order_id
    LEFT JOIN raw_products p ON p.product_id = l.product_id
)
SELECT product_type, site, count(*) AS total_orders, sum(amount)::DECIMAL(28, 2) AS total_revenue,
       (sign(total_revenue) * (((abs(total_revenue) * 20000)::HUGEINT + total_orders) // nullif(2 * total_orders, 0))
           * 0.0001)::DECIMAL(28, 4) AS avg_order_value
FROM typed
GROUP BY 1, 2
