-- The orders that are open now.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, customer_id, order_date, status, amount FROM cur_orders WHERE status IN ('placed', 'shipped')
