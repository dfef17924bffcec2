-- Each month's audit counts, and the last month published by then.
WITH per_key AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_start, count(*) AS copies,
           count(*) FILTER (mrr IS NULL) AS missing, count(*) FILTER (mrr < 0) AS negative
    FROM raw_subscriptions
    GROUP BY account_id, snapshot_date
), months AS (
    SELECT month_start, sum(copies)::BIGINT AS row_count, sum(missing)::BIGINT AS null_rows,
           sum(negative)::BIGINT AS range_rows, count(*) FILTER (copies > 1) AS duplicate_keys,
           null_rows + range_rows + duplicate_keys = 0 AND row_count >= 100 AS published
    FROM per_key
    GROUP BY month_start
)
SELECT *, max(month_start) FILTER (published) OVER so_far AS live_month,
       coalesce(arg_max(row_count, month_start) FILTER (published) OVER so_far, 0) AS live_rows
FROM months
WINDOW so_far AS (ORDER BY month_start)
