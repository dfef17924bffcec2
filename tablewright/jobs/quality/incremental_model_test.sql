-- Billable orders against invoiced ones in the week of each execution time, as multisets at three levels.
WITH orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), times AS (SELECT unnest(['2024-03-13', '2024-05-06', '2025-01-01'])::TIMESTAMP AS execution_time),
weeks AS (SELECT * FROM times JOIN orders ON date_trunc('week', order_date) = date_trunc('week', execution_time)),
sides AS (
    SELECT execution_time, true AS actual, order_id, order_date::DATE AS day, site, amount::DECIMAL(38, 2) AS amount
    FROM weeks WHERE status IN ('shipped', 'completed', 'returned')
    UNION ALL
    SELECT execution_time, false, order_id, order_date::DATE, site, invoiced
    FROM weeks JOIN (
        SELECT order_id, sum(amount) AS invoiced FROM ledger_entries WHERE entry_type = 'invoice' GROUP BY 1
    ) USING (order_id)
), outputs AS (
    SELECT execution_time, actual, day, site, count(*) AS n, coalesce(sum(amount), 0) AS amount FROM sides GROUP BY ALL
), compared AS (
    SELECT execution_time, actual, 'billable' AS target, order_id, amount FROM sides
    UNION ALL BY NAME SELECT *, 'output' AS target FROM outputs
    UNION ALL BY NAME SELECT execution_time, actual, day, site, 'output_partial' AS target FROM outputs
), counts AS (
    SELECT execution_time, target, count(*) FILTER (actual) AS a, count(*) FILTER (NOT actual) AS e
    FROM compared GROUP BY execution_time, target, order_id, amount, day, site, n
    UNION ALL SELECT execution_time, unnest(['billable', 'output', 'output_partial']), 0, 0 FROM times
)
SELECT execution_time, target, sum(a)::BIGINT AS actual_rows, sum(e)::BIGINT AS expected_rows,
       sum(greatest(e - a, 0))::BIGINT AS missing_rows, sum(greatest(a - e, 0))::BIGINT AS unexpected_rows,
       bool_and(a = e) AS passed
FROM counts
GROUP BY 1, 2
