-- Orders, buyers and revenue per hour, day, week, month, quarter and year.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT granularity, date_trunc(granularity, order_date)::TIMESTAMP AS period_start, count(*) AS total_orders,
       count(DISTINCT customer_id) AS buyer_count, sum(amount)::DECIMAL(28, 2) AS total_revenue
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month', 'quarter', 'year']) AS granularity FROM cur_orders)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
