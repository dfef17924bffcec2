-- Net line revenue by product type and by site.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT DISTINCT * FROM raw_order_lines), net_lines AS (
    SELECT *, round(quantity::DECIMAL(10, 0) * unit_price::DECIMAL(28, 2) * (1 - coalesce(discount_rate, 0)), 2) AS net
    FROM lines
    WHERE quantity > 0 AND unit_price IS NOT NULL
)
SELECT 'by_product_type' AS model_name, product_type AS group_name, count(*) AS line_count, sum(net) AS net_revenue
FROM net_lines LEFT JOIN raw_products USING (product_id)
GROUP BY 2
UNION ALL
SELECT 'by_site', site, count(*), sum(net) FROM net_lines LEFT JOIN cur_orders USING (order_id) GROUP BY 2
