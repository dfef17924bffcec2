-- Each day's figures from the first run at which three quarters of its orders were invoiced.
WITH runs(run_at) AS (VALUES (TIMESTAMP '2024-04-01 06:00:00'), (TIMESTAMP '2024-07-01 06:00:00')), seen AS (
    SELECT * FROM runs JOIN raw_orders ON loaded_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, order_id ORDER BY updated_at DESC) = 1
), invoices AS (
    SELECT order_id, min(posted_at) AS invoiced_at FROM ledger_entries WHERE entry_type = 'invoice' GROUP BY 1
), ready AS (
    SELECT order_date::DATE AS order_day, run_at, count(*) AS order_count,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue
    FROM seen LEFT JOIN invoices USING (order_id)
    WHERE order_date < run_at::DATE
    GROUP BY 1, 2
    HAVING 4 * count(*) FILTER (invoiced_at < run_at) >= 3 * count(*)
), processed AS (
    SELECT * FROM ready QUALIFY row_number() OVER (PARTITION BY order_day ORDER BY run_at) = 1
)
SELECT order_day, CASE WHEN run_at IS NULL THEN 'waiting' ELSE 'processed' END AS outcome,
       run_at, order_count, total_revenue
FROM (SELECT DATE '2024-01-01' + range::INT AS order_day FROM range(182)) LEFT JOIN processed USING (order_day)
