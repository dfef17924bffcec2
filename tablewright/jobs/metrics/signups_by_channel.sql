-- Monthly signups by the channel of each customer's first version.
WITH first_versions AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at) = 1
)
SELECT date_trunc('month', signup_date)::TIMESTAMP AS period_start, channel, count(*) AS total_signups
FROM first_versions
WHERE signup_date IS NOT NULL
GROUP BY 1, 2
