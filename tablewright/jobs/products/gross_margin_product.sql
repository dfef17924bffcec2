-- Gross margin by month and product type, from the lines whose cost is known.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (
    SELECT date_trunc('month', order_date)::TIMESTAMP AS order_month, product_type,
           round(quantity::DECIMAL(10, 0) * unit_price::DECIMAL(28, 2) * (1 - coalesce(discount_rate, 0)), 2)
               ::DECIMAL(38, 2) AS net,
           quantity::DECIMAL(10, 0) * unit_cost::DECIMAL(28, 2) AS cost
    FROM (SELECT DISTINCT * FROM raw_order_lines WHERE quantity > 0 AND unit_price IS NOT NULL) l
    LEFT JOIN cur_orders o ON o.order_id = l.order_id
    LEFT JOIN raw_products p ON p.product_id = l.product_id
    LEFT JOIN product_costs c ON c.product_id = l.product_id
    WHERE coalesce(lower(trim(status, ' ')), '') NOT IN ('cancelled', 'returned')
), totals AS (
    SELECT order_month, product_type, count(*) AS line_count, count(*) FILTER (net < cost) AS lines_below_cost,
           sum(net) AS net_revenue, coalesce(sum(net) FILTER (cost IS NOT NULL), 0) AS costed_revenue,
           coalesce(sum(cost), 0) AS cost_of_goods
    FROM lines
    GROUP BY 1, 2
)
SELECT *, costed_revenue - cost_of_goods AS gross_margin,
       (costed_revenue - cost_of_goods)::DOUBLE / nullif(costed_revenue, 0)::DOUBLE AS margin_rate
FROM totals
