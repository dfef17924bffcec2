-- One share per quality dimension of the orders, with its status and severity.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), invoices AS (
    SELECT order_id, sum(amount) AS invoiced FROM ledger_entries WHERE entry_type = 'invoice' GROUP BY 1
), counts(dimension, passed, checked) AS (
    SELECT 'completeness', count(customer_id), count(*) FROM cur_orders
    UNION ALL SELECT 'validity', count(*) FILTER (amount >= 0), count(amount) FROM cur_orders
    UNION ALL
    SELECT 'conformity', count(*) FILTER (status IN ('placed', 'shipped', 'completed', 'cancelled', 'returned')),
           count(*)
    FROM cur_orders
    UNION ALL
    SELECT 'consistency', count(*) FILTER (customer_id IN (SELECT customer_id FROM raw_customers)), count(customer_id)
    FROM cur_orders
    UNION ALL
    SELECT 'accuracy', count(*) FILTER (abs(amount - invoiced) <= 0.01), count(*)
    FROM cur_orders JOIN invoices USING (order_id)
    UNION ALL SELECT 'timeliness', count(*) FILTER (loaded_at <= updated_at + INTERVAL 1 DAY), count(*) FROM cur_orders
    UNION ALL SELECT 'uniqueness', count(DISTINCT raw_orders), count(*) FROM raw_orders
    UNION ALL
    SELECT 'coverage', count(DISTINCT order_date::DATE), 182
    FROM cur_orders
    WHERE order_date::DATE - DATE '2024-01-01' BETWEEN 0 AND 181
)
SELECT dimension, passed / nullif(checked, 0) AS observed,
       CASE WHEN observed IS NULL THEN 'no_data' WHEN observed < 0.98 THEN 'fail'
            WHEN observed < 0.995 THEN 'warn' ELSE 'pass' END AS check_status,
       if(dimension IN ('completeness', 'accuracy'), 'high', 'low') AS severity
FROM counts
