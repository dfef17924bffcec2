-- Account days, opening and closing revenue, and revenue per paying account, by week and plan.
WITH days AS (SELECT DISTINCT * FROM raw_subscriptions), marked AS (
    SELECT *, date_trunc('week', snapshot_date)::TIMESTAMP AS period_start,
           snapshot_date = min(snapshot_date) OVER (PARTITION BY period_start) AS opens,
           snapshot_date = max(snapshot_date) OVER (PARTITION BY period_start) AS closes
    FROM days
)
SELECT period_start, plan_type, count(*) AS account_days,
       (sum(mrr) FILTER (opens))::DECIMAL(28, 2) AS opening_mrr,
       (sum(mrr) FILTER (closes))::DECIMAL(28, 2) AS closing_mrr,
       count(*) FILTER (closes AND mrr > 0) AS paying_accounts,
       (sign(closing_mrr) * (((abs(closing_mrr) * 20000)::HUGEINT + paying_accounts) // nullif(2 * paying_accounts, 0))
           * 0.0001)::DECIMAL(28, 4) AS mrr_per_account
FROM marked
GROUP BY 1, 2
