-- Each site's daily revenue against its own last 28 days.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), calendar AS (
    SELECT site,
           unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS order_day
    FROM cur_orders
    WHERE site IS NOT NULL
    GROUP BY 1
), daily AS (
    SELECT c.site, order_day, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar c LEFT JOIN cur_orders o ON o.site = c.site AND order_date::DATE = order_day
    GROUP BY 1, 2
)
SELECT d.site, d.order_day, d.revenue,
       if(count(h.revenue) >= 7, avg(h.revenue), NULL) AS baseline_mean,
       if(count(h.revenue) >= 7, stddev_samp(h.revenue), NULL) AS baseline_stddev,
       if(min(h.revenue) < max(h.revenue), (d.revenue - baseline_mean) / baseline_stddev, NULL) AS z_score,
       CASE WHEN z_score IS NULL THEN 'no_data' WHEN abs(z_score) > 3 THEN 'fail'
            WHEN abs(z_score) > 2 THEN 'warn' ELSE 'pass' END AS check_status
FROM daily d LEFT JOIN daily h ON h.site = d.site AND d.order_day - h.order_day BETWEEN 1 AND 28
GROUP BY 1, 2, 3
