-- The weekly share of orders within a cent of the total of their lines.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT DISTINCT * FROM raw_order_lines), totals AS (
    SELECT order_id, bool_and(quantity IS NOT NULL AND unit_price IS NOT NULL) AS whole,
           sum(quantity::DECIMAL(10, 0) * unit_price::DECIMAL(28, 2) * (1 - coalesce(discount_rate, 0))) AS line_total
    FROM lines
    GROUP BY 1
)
SELECT date_trunc('week', order_date)::DATE AS order_week, count(*) AS compared_orders,
       count(*) FILTER (whole AND abs(amount - line_total) <= 0.01) AS agreeing_orders,
       agreeing_orders / compared_orders AS share,
       CASE WHEN share IS NULL THEN 'no_data' WHEN share < 0.95 THEN 'fail'
            WHEN share < 0.965 THEN 'warn' ELSE 'pass' END AS check_status
FROM cur_orders JOIN totals USING (order_id)
GROUP BY 1
