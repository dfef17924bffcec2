-- Accounts of each month's opening snapshot that its closing snapshot lacks, by plan and tier.
WITH cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), days AS (SELECT DISTINCT * FROM raw_subscriptions), closings AS (
    SELECT date_trunc('month', snapshot_date)::TIMESTAMP AS month, max(snapshot_date) AS day FROM days GROUP BY 1
), months AS (
    SELECT this.month AS period_start, opening.plan_type, customer_tier, count(*) AS opened,
           count(*) FILTER (closing.account_id IS NULL) AS lost,
           coalesce(sum(opening.mrr) FILTER (closing.account_id IS NULL), 0)::DECIMAL(28, 2) AS churned_mrr
    FROM closings this
    JOIN closings prior ON prior.month + INTERVAL 1 MONTH = this.month
    JOIN days opening ON opening.snapshot_date = prior.day
    LEFT JOIN days closing ON closing.snapshot_date = this.day AND closing.account_id = opening.account_id
    LEFT JOIN cur_customers c ON c.customer_id = opening.customer_id
    GROUP BY 1, 2, 3
)
SELECT period_start, plan_type, customer_tier, opened AS opening_accounts, lost AS churned_accounts,
       (sign(lost) * (((abs(lost) * 20000)::HUGEINT + opened) // nullif(2 * opened, 0))
           * 0.0001)::DECIMAL(28, 4) AS churn_rate,
       churned_mrr
FROM months
