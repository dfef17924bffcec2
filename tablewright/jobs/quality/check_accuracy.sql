-- Per site, the share of invoiced orders within a cent of the ledger.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), invoices AS (
    SELECT order_id, sum(amount) AS invoiced FROM ledger_entries WHERE entry_type = 'invoice' GROUP BY 1
)
SELECT site, count(invoiced) AS compared_orders, count(*) FILTER (abs(amount - invoiced) <= 0.01) AS accurate_orders,
       accurate_orders / nullif(compared_orders, 0) AS share, coalesce(sum(abs(amount - invoiced)), 0) AS total_gap,
       CASE WHEN share IS NULL THEN 'no_data' WHEN share < 0.95 THEN 'fail'
            WHEN share < 0.96 THEN 'warn' ELSE 'pass' END AS check_status
FROM cur_orders LEFT JOIN invoices USING (order_id)
GROUP BY 1
