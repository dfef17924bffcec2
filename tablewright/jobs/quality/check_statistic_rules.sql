-- Five statistics of the current orders of each month and site, each rated against its own thresholds.
WITH orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), figures AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, site,
           [count(*)::DOUBLE, count(DISTINCT customer_id), avg(amount) FILTER (status = 'completed'),
            median(amount::DECIMAL(38, 3))::DOUBLE, stddev_samp(amount)] AS figure
    FROM orders WHERE order_date IS NOT NULL GROUP BY 1, 2
), rules(place, rule_name, warn_below, warn_above, fail_below, fail_above) AS (
    VALUES (1, 'row_count', 100, NULL, 10, NULL), (2, 'buyer_count', 20, NULL, NULL, NULL),
           (3, 'mean_amount', NULL, 200, NULL, 250), (4, 'median_amount', 70, 120, 50, 150),
           (5, 'amount_stddev', NULL, 500, NULL, 1000)
)
SELECT month_start, site, rule_name, figure[place] AS observed,
       CASE WHEN observed IS NULL THEN 'no_data'
            WHEN observed < fail_below OR observed > fail_above THEN 'fail'
            WHEN observed < warn_below OR observed > warn_above THEN 'warn' ELSE 'pass' END AS check_status
FROM figures, rules
