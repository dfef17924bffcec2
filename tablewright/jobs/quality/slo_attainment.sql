-- Per site and month, the days on which the freshness and completeness objectives were met.
WITH arrived AS (
    SELECT *, min(loaded_at) OVER (PARTITION BY order_id) AS arrived_at FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), judged AS (
    SELECT site, order_date::DATE AS order_day, unnest(['freshness', 'completeness']) AS objective,
           unnest([100 * count(*) FILTER (arrived_at <= order_date::DATE + INTERVAL 30 HOURS) >= 95 * count(*),
                   100 * count(amount) >= 98 * count(*)]) AS met
    FROM arrived
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT objective, site, date_trunc('month', order_day)::DATE AS month_start, count(*) AS days_judged,
       count(*) FILTER (met) AS days_met, days_met / days_judged AS attainment,
       10 * days_met < 9 * days_judged AS breached
FROM judged
GROUP BY 1, 2, 3
