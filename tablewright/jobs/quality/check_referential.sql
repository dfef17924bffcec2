-- Foreign keys without a parent, and how many children carry each.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT DISTINCT * FROM raw_order_lines), orphans(relationship, missing_key) AS (
    SELECT 'order_customer', customer_id FROM cur_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'line_order', order_id FROM lines ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'line_product', product_id FROM lines ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'entry_order', order_id FROM ledger_entries ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'customer_parent', c.parent_id FROM cur_customers c ANTI JOIN raw_customers p ON p.customer_id = c.parent_id
)
SELECT relationship, missing_key, count(*) AS child_rows, 'consistency' AS dimension
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY 1, 2
