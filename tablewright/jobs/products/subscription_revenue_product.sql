-- Recurring revenue by plan on each month's last snapshot.
WITH days AS (SELECT DISTINCT * FROM raw_subscriptions), marked AS (
    SELECT *, max(snapshot_date) OVER (PARTITION BY date_trunc('month', snapshot_date)) AS closing_date FROM days
)
SELECT date_trunc('month', closing_date)::TIMESTAMP AS month_start, plan_type, closing_date,
       count(*) FILTER (snapshot_date = closing_date) AS active_accounts,
       (sum(mrr) FILTER (snapshot_date = closing_date))::DECIMAL(28, 2) AS total_mrr,
       (12 * total_mrr)::DECIMAL(28, 2) AS total_arr
FROM marked
GROUP BY 1, 2, 3
