-- Match rate, fan-out and cardinality of each pair of entities on each integer or text column they share.
WITH orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), cells(table_name, key_column, value) AS (
    SELECT 'quotes', unnest(['customer_id', 'product_id']), unnest([customer_id, product_id])::TEXT FROM price_quotes
    UNION ALL SELECT 'ledger', 'order_id', order_id::TEXT FROM ledger_entries
    UNION ALL SELECT 'orders', unnest(['order_id', 'customer_id', 'product_id', 'site', 'status']),
                     unnest([order_id::TEXT, customer_id::TEXT, product_id::TEXT, site, status]) FROM orders
    UNION ALL SELECT 'customers', unnest(['customer_id', 'site', 'status']),
                     unnest([customer_id::TEXT, site, status]) FROM customers
    UNION ALL SELECT 'products', 'product_id', product_id::TEXT FROM raw_products
    UNION ALL SELECT 'lines', unnest(['order_id', 'product_id', 'quantity']),
                     unnest([order_id, product_id, quantity])::TEXT FROM (SELECT DISTINCT * FROM raw_order_lines)
    UNION ALL SELECT 'quotes', 'quantity', quantity::TEXT FROM price_quotes
    UNION ALL SELECT 'subscriptions', 'customer_id', customer_id::TEXT FROM (SELECT DISTINCT * FROM raw_subscriptions)
    UNION ALL SELECT 'customers', 'region', region FROM customers
    UNION ALL SELECT 'installs', 'region', region FROM (SELECT DISTINCT * FROM raw_installs)
    UNION ALL SELECT 'weather', 'site', site FROM (SELECT DISTINCT * FROM weather_readings)
), counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL), holders AS (
    SELECT key_column, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (VALUES ('order_id', ['lines', 'ledger', 'orders']), ('product_id', ['lines', 'quotes', 'orders', 'products']),
                 ('customer_id', ['quotes', 'subscriptions', 'orders', 'customers']), ('quantity', ['lines', 'quotes']),
                 ('site', ['orders', 'customers', 'weather']), ('status', ['orders', 'customers']),
                 ('region', ['customers', 'installs'])) shared(key_column, names)
), suggested AS (
    SELECT a.key_column, a.name AS left_table, b.name AS right_table
    FROM holders a JOIN holders b ON a.key_column = b.key_column AND a.place < b.place
)
SELECT s.key_column, left_table, right_table, coalesce(sum(l.n) FILTER (r.n > 0), 0) / sum(l.n) AS match_rate,
       coalesce(max(r.n), 0) AS max_fan_out,
       ['one', 'many'][1 + (max(l.n) FILTER (r.n > 0) > 1)::INT] || '_to_' || ['one', 'many'][1 + (max(r.n) > 1)::INT]
           AS cardinality
FROM suggested s
LEFT JOIN counts l ON l.table_name = left_table AND l.key_column = s.key_column
LEFT JOIN counts r ON r.table_name = right_table AND r.key_column = s.key_column AND r.value = l.value
GROUP BY 1, 2, 3
