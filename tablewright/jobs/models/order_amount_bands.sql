-- The band that holds each order's amount.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT order_id, amount,
       (SELECT arg_min(band, band_id) FROM score_bands
        WHERE score_name = 'order_amount' AND amount >= lower_bound AND coalesce(amount < upper_bound, true)) AS band
FROM cur_orders
