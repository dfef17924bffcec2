-- Pairs of order and amount that fulfilled orders and invoices hold unequally often.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), sides AS (
    SELECT order_id, amount, true AS actual FROM cur_orders WHERE status IN ('shipped', 'completed', 'returned')
    UNION ALL SELECT order_id, amount, false FROM ledger_entries WHERE entry_type = 'invoice'
)
SELECT order_id, amount, count(*) FILTER (actual) AS actual_count, count(*) FILTER (NOT actual) AS expected_count,
       if(expected_count > actual_count, 'missing', 'unexpected') AS verdict
FROM sides
GROUP BY 1, 2
HAVING actual_count <> expected_count
