-- Distinct keys as a share of delivered rows, per feed and month.
WITH delivered(table_name, arrived, row_key) AS (
    SELECT 'raw_orders', loaded_at, order_id || ' ' || updated_at FROM raw_orders
    UNION ALL SELECT 'raw_subscriptions', snapshot_date, account_id || ' ' || snapshot_date FROM raw_subscriptions
    UNION ALL SELECT 'raw_installs', received_at, install_id::TEXT FROM raw_installs
)
SELECT table_name, date_trunc('month', arrived)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT row_key) AS distinct_keys, distinct_keys / row_count AS share,
       CASE WHEN share IS NULL THEN 'no_data' WHEN share < 0.98 THEN 'fail'
            WHEN share < 1 THEN 'warn' ELSE 'pass' END AS check_status
FROM delivered
GROUP BY 1, 2
