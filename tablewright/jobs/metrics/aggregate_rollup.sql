-- Quarterly order measures by product type, straight from the orders.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT date_trunc('quarter', order_date)::TIMESTAMP AS order_quarter, product_type, count(*) AS total_orders,
       sum(amount)::DECIMAL(28, 2) AS total_revenue, min(amount) AS min_amount, max(amount) AS max_amount,
       (sign(total_revenue) * (((abs(total_revenue) * 20000)::HUGEINT + count(amount)) // nullif(2 * count(amount), 0))
           * 0.0001)::DECIMAL(28, 4) AS avg_amount,
       (sign(total_revenue) * (((abs(total_revenue) * 20000)::HUGEINT + total_orders) // nullif(2 * total_orders, 0))
           * 0.0001)::DECIMAL(28, 4) AS avg_order_value
FROM cur_orders LEFT JOIN raw_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
