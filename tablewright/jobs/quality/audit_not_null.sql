-- Current orders with a null in a required column.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id,
       concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL), if(site IS NULL, 'site', NULL),
                 if(order_date IS NULL, 'order_date', NULL), if(amount IS NULL, 'amount', NULL)) AS null_columns
FROM cur_orders
WHERE null_columns <> ''
