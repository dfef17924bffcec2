-- Unbroken runs of snapshots in which an account keeps its plan and recurring revenue.
WITH days AS (SELECT DISTINCT * FROM raw_subscriptions), snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM days)
), islands AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY account_id, plan_type, mrr ORDER BY snapshot_no) AS island
    FROM days JOIN snapshots USING (snapshot_date)
)
SELECT account_id, min(snapshot_date)::TIMESTAMP AS valid_from,
       last(next_date ORDER BY snapshot_no)::TIMESTAMP AS valid_to,
       plan_type, mrr, first(seats ORDER BY snapshot_no) AS seats
FROM islands
GROUP BY account_id, plan_type, mrr, island
