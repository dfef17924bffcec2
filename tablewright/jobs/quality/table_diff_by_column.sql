-- Per column, how customers who are not closed differ between April and now.
WITH cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), april_customers AS (
    SELECT * FROM raw_customers WHERE loaded_at < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), pairs AS (
    SELECT was, now
    FROM (SELECT customer_id, [email, customer_tier, region, status, channel, credit_limit::TEXT] AS was
          FROM april_customers WHERE status IS DISTINCT FROM 'Closed')
    FULL JOIN (SELECT customer_id, [email, customer_tier, region, status, channel, credit_limit::TEXT] AS now
               FROM cur_customers WHERE status IS DISTINCT FROM 'Closed') USING (customer_id)
), compared(n, column_name) AS (
    VALUES (1, 'email'), (2, 'customer_tier'), (3, 'region'), (4, 'status'), (5, 'channel'), (6, 'credit_limit')
)
SELECT column_name,
       count(*) FILTER (len(was) = len(now) AND was[n] IS DISTINCT FROM now[n]) AS changed_rows,
       count(*) FILTER (len(was) = len(now) AND was[n] IS NOT NULL AND now[n] IS NULL) AS became_null,
       count(*) FILTER (len(was) = len(now) AND was[n] IS NULL AND now[n] IS NOT NULL) AS became_filled,
       count(now) FILTER (was IS NULL) AS added_keys, count(was) FILTER (now IS NULL) AS removed_keys,
       count(*) FILTER (len(was) = len(now)) AS common_keys
FROM compared LEFT JOIN pairs ON true
GROUP BY 1
