-- The greatest gap, and the area, between the cumulative shares of each month's values and the month's before.
WITH cur_orders AS (
    SELECT order_id, date_trunc('month', order_date)::DATE AS month_start, amount FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT * FROM (SELECT DISTINCT * FROM raw_order_lines) JOIN cur_orders USING (order_id)),
cells AS (
    SELECT * FROM (SELECT 'amount' AS column_name, month_start, amount::DECIMAL(20, 2) AS value FROM cur_orders
                   UNION ALL SELECT 'quantity', month_start, quantity FROM lines
                   UNION ALL SELECT 'unit_price', month_start, unit_price FROM lines)
    WHERE month_start IS NOT NULL AND value IS NOT NULL
), months AS (
    SELECT column_name, month_start, lag(month_start) OVER in_order AS baseline_month, count(*) AS value_count,
           lag(count(*)) OVER in_order AS baseline_count
    FROM cells GROUP BY 1, 2 WINDOW in_order AS (PARTITION BY column_name ORDER BY month_start)
), points AS (
    SELECT m.*, value, count(*) FILTER (c.month_start = m.month_start) AS ours,
           count(*) FILTER (c.month_start = m.baseline_month) AS theirs
    FROM months m JOIN cells c ON c.column_name = m.column_name AND c.month_start IN (m.month_start, m.baseline_month)
    WHERE baseline_month IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, abs(sum(ours) OVER up * baseline_count - sum(theirs) OVER up * value_count) AS gap,
           lead(value, 1, value) OVER up - value AS width
    FROM points WINDOW up AS (PARTITION BY column_name, month_start ORDER BY value)
)
SELECT column_name, month_start, baseline_month, value_count, baseline_count,
       max(gap)::DOUBLE / (value_count * baseline_count) AS ks_distance,
       sum(gap::DOUBLE * width::DOUBLE) / (value_count * baseline_count) AS wasserstein_distance,
       if(10 * max(gap) > value_count * baseline_count, 'warn', 'pass') AS check_status
FROM gaps
GROUP BY 1, 2, 3, 4, 5
