-- Half the summed difference in bin shares between each month and the first.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cells AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, unnest(['amount', 'site', 'status']) AS column_name,
           unnest([CASE WHEN amount < 0 THEN 'negative' WHEN amount >= 1000 THEN 'large'
                        ELSE (floor(amount)::INT // 100)::TEXT END, site, status]) AS bin
    FROM cur_orders
    WHERE order_date IS NOT NULL
), shares AS (
    SELECT month_start, column_name, bin, sum(count(*)) OVER (PARTITION BY month_start, column_name) AS row_count,
           count(*) / row_count AS share, month_start = min(month_start) OVER () AS is_baseline
    FROM cells
    GROUP BY 1, 2, 3
), gaps AS (
    SELECT m.month_start, m.column_name, m.row_count, abs(sum(if(s.is_baseline, -s.share, s.share))) AS gap
    FROM (SELECT DISTINCT month_start, column_name, row_count FROM shares WHERE NOT is_baseline) m
    JOIN shares s ON s.column_name = m.column_name AND (s.is_baseline OR s.month_start = m.month_start)
    GROUP BY m.month_start, m.column_name, m.row_count, s.bin
)
SELECT month_start, column_name, row_count::BIGINT AS row_count, sum(gap) / 2 AS distance,
       if(round(distance, 13) > 0.1, 'warn', 'pass') AS check_status
FROM gaps
GROUP BY 1, 2, 3
