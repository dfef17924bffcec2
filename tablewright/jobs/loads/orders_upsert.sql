-- Each order's latest row and the load that brought it.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT * EXCLUDE (loaded_at),
       CASE WHEN loaded_at < TIMESTAMP '2024-03-01' THEN 1
            WHEN loaded_at < TIMESTAMP '2024-05-01' THEN 2 ELSE 3 END AS batch_no
FROM cur_orders
