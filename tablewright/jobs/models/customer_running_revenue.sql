-- Each order's running total, 30-day revenue and mean of five orders.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), framed AS (
    SELECT order_id, customer_id,
           (sum(coalesce(amount, 0)) OVER in_order)::DECIMAL(28, 2) AS running_revenue,
           (sum(coalesce(amount, 0)) OVER (
               PARTITION BY customer_id ORDER BY order_date::DATE RANGE INTERVAL 29 DAYS PRECEDING
           ))::DECIMAL(28, 2) AS revenue_30d,
           sum(amount) OVER (in_order ROWS 4 PRECEDING) AS recent,
           count(amount) OVER (in_order ROWS 4 PRECEDING) AS known
    FROM cur_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT * EXCLUDE (recent, known),
       (sign(recent) * (((abs(recent) * 20000)::HUGEINT + known) // nullif(2 * known, 0))
           * 0.0001)::DECIMAL(28, 4) AS avg_last_5
FROM framed
