-- Each account's change of recurring revenue from one snapshot to the next, classed and summed by month.
WITH days AS (SELECT DISTINCT account_id, snapshot_date, mrr, true AS is_live FROM raw_subscriptions),
snapshots AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM days)
), earlier AS (
    SELECT account_id, next_date AS snapshot_date, mrr AS previous_mrr, true AS was_live
    FROM days JOIN snapshots USING (snapshot_date)
    WHERE next_date IS NOT NULL
), moves AS (
    SELECT account_id, snapshot_date, coalesce(mrr, 0)::DECIMAL(28, 2) - coalesce(previous_mrr, 0) AS change,
           CASE WHEN snapshot_date = min(snapshot_date) OVER () THEN 'opening'
                WHEN snapshot_date = min(snapshot_date) OVER (PARTITION BY account_id) THEN 'new'
                WHEN was_live IS NULL THEN 'returned'
                WHEN is_live IS NULL THEN 'left'
                WHEN mrr IS NULL AND previous_mrr IS NOT NULL THEN 'became_unknown'
                WHEN mrr IS NOT NULL AND previous_mrr IS NULL THEN 'became_known'
                WHEN mrr > previous_mrr THEN 'expansion'
                WHEN mrr < previous_mrr THEN 'contraction' END AS movement
    FROM days FULL JOIN earlier USING (account_id, snapshot_date)
)
SELECT date_trunc('month', snapshot_date)::TIMESTAMP AS period_start, movement,
       count(DISTINCT account_id) AS moved_accounts, sum(change)::DECIMAL(28, 2) AS mrr_change
FROM moves
WHERE movement IS NOT NULL
GROUP BY 1, 2
