-- Every column of whole numbers or text against every other of its kind, by a join of their counted values.
WITH numbers AS (
    SELECT 'raw_orders' AS tbl, * FROM (UNPIVOT (SELECT order_id, customer_id, product_id FROM raw_orders) ON *)
    UNION ALL SELECT 'raw_order_lines', *
    FROM (UNPIVOT (SELECT order_id, line_no, product_id, quantity FROM raw_order_lines) ON *)
    UNION ALL SELECT 'raw_customers', * FROM (UNPIVOT (SELECT customer_id, parent_id FROM raw_customers) ON *)
    UNION ALL SELECT 'raw_products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'raw_subscriptions', *
    FROM (UNPIVOT (SELECT account_id, customer_id, seats FROM raw_subscriptions) ON *)
    UNION ALL SELECT 'ledger_entries', * FROM (UNPIVOT (SELECT entry_id, order_id FROM ledger_entries) ON *)
    UNION ALL SELECT 'price_quotes', *
    FROM (UNPIVOT (SELECT quote_id, customer_id, product_id, quantity FROM price_quotes) ON *)
), texts AS (
    SELECT 'raw_orders' AS tbl, * FROM (UNPIVOT (SELECT site, status, note FROM raw_orders) ON *)
    UNION ALL SELECT 'raw_customers', *
    FROM (UNPIVOT (SELECT site, customer_no, customer_name, email, customer_tier, region, status, order_flag, channel
                   FROM raw_customers) ON *)
    UNION ALL SELECT 'raw_products', *
    FROM (UNPIVOT (SELECT product_name, product_type, description FROM raw_products) ON *)
    UNION ALL SELECT 'raw_subscriptions', 'plan_type', plan_type FROM raw_subscriptions WHERE plan_type IS NOT NULL
    UNION ALL SELECT 'ledger_entries', 'entry_type', entry_type FROM ledger_entries
), counted AS (
    SELECT tbl, name, kind, value, count(*) AS copies, sum(count(*)) OVER whole_column AS all_rows,
           count(*) OVER whole_column AS all_values
    FROM (SELECT tbl, name, 'number' AS kind, value::TEXT AS value FROM numbers
          UNION ALL SELECT tbl, name, 'text', value FROM texts)
    GROUP BY tbl, name, kind, value
    WINDOW whole_column AS (PARTITION BY tbl, name)
)
SELECT c.tbl AS child_table, c.name AS child_column, p.tbl AS parent_table, p.name AS parent_column,
       c.all_rows::BIGINT AS child_rows, sum(c.copies)::BIGINT AS matched_rows, c.all_values AS child_values,
       p.all_values AS parent_values, count(*) AS shared_values, count(*) = c.all_values AS is_contained
FROM counted c JOIN counted p ON c.kind = p.kind AND c.value = p.value AND (c.tbl != p.tbl OR c.name != p.name)
GROUP BY c.tbl, c.name, p.tbl, p.name, c.all_rows, c.all_values, p.all_values
HAVING 10 * sum(c.copies) >= 9 * c.all_rows
