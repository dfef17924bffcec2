-- Each order beside its customer's previous, next, first and last orders.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, customer_id, lag(amount) OVER whole AS previous_amount,
       (epoch_us(order_date) - lag(epoch_us(order_date)) OVER whole) // 1000000 AS seconds_since_previous,
       lead(order_date) OVER whole AS next_order_at,
       first_value(amount) OVER whole AS first_amount, last_value(amount) OVER whole AS last_amount
FROM cur_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW whole AS (
    PARTITION BY customer_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
