-- Each day's order count against the day before.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), calendar AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS order_day
    FROM cur_orders
), counts AS (
    SELECT order_day, count(order_id) AS row_count, lag(count(order_id)) OVER (ORDER BY order_day) AS previous_count
    FROM calendar LEFT JOIN cur_orders ON order_date::DATE = order_day
    GROUP BY 1
)
SELECT *, (row_count - previous_count) / nullif(previous_count, 0) AS change_share,
       CASE WHEN change_share IS NULL THEN 'no_data' WHEN 5 * row_count <= 3 * previous_count THEN 'fail'
            ELSE 'pass' END AS check_status
FROM counts
