-- Per month and region, the share of expected customers who ordered.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM cur_orders
), buyers AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month_start, true AS bought FROM cur_orders
)
SELECT month_start, region, count(*) AS expected_keys, count(bought) AS covered_keys,
       covered_keys / expected_keys AS share,
       CASE WHEN share IS NULL THEN 'no_data' WHEN share < 0.5 THEN 'fail'
            WHEN share < 0.6 THEN 'warn' ELSE 'pass' END AS check_status
FROM months
JOIN cur_customers ON status = 'Active' AND signup_date < month_start
LEFT JOIN buyers USING (customer_id, month_start)
GROUP BY 1, 2
