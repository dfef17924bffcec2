-- Customer versions, leaving out those that arrived in a load after a later version.
WITH versions AS (
    SELECT DISTINCT *,
           (loaded_at >= TIMESTAMP '2024-03-01')::INT + (loaded_at >= TIMESTAMP '2024-05-01')::INT AS load_no
    FROM raw_customers
)
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       customer_tier, region, status, channel
FROM versions v
WHERE NOT EXISTS (
    SELECT 1 FROM versions e
    WHERE e.customer_id = v.customer_id AND e.load_no < v.load_no AND e.updated_at >= v.updated_at
)
