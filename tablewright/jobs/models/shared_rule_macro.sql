-- Rows of three feeds by how late they arrived.
WITH delays AS (
    SELECT 'raw_orders' AS table_name, epoch_us(loaded_at) - epoch_us(updated_at) AS delay, 1 AS grace, 72 AS cutoff
    FROM (SELECT DISTINCT * FROM raw_orders)
    UNION ALL
    SELECT 'raw_customers', epoch_us(loaded_at) - epoch_us(updated_at), 26, 168
    FROM (SELECT DISTINCT * FROM raw_customers)
    UNION ALL
    SELECT 'raw_installs', epoch_us(received_at) - epoch_us(install_date), 1, 48
    FROM (SELECT DISTINCT * FROM raw_installs)
)
SELECT table_name,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early'
            WHEN delay <= grace * 3600000000 THEN 'on_time' WHEN delay <= cutoff * 3600000000 THEN 'late'
            ELSE 'very_late' END AS delay_class,
       count(*) AS row_count
FROM delays
GROUP BY 1, 2
