-- The daily share of orders in which each important column is filled.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cells AS (
    SELECT order_date::DATE AS order_day,
           unnest(['customer_id', 'product_id', 'site', 'status', 'amount']) AS column_name,
           unnest([customer_id::TEXT, product_id::TEXT, site, status, amount::TEXT]) AS cell
    FROM cur_orders
)
SELECT order_day, column_name, count(*) AS row_count, count(cell) AS filled_count, filled_count / row_count AS share,
       CASE WHEN share IS NULL THEN 'no_data' WHEN share < 0.9 THEN 'fail'
            WHEN share < 0.99 THEN 'warn' ELSE 'pass' END AS check_status
FROM cells
GROUP BY 1, 2
