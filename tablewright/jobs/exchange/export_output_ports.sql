-- The current orders, once per output port.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT unnest(['parquet', 'csv', 'json']) AS port, order_id, order_date, amount, nullif(note, '') AS note
FROM cur_orders
