-- Per release, the share of install reports that meet each validity rule.
WITH attempts AS (SELECT DISTINCT * FROM raw_installs), verdicts AS (
    SELECT release_version, unnest(['known_device_type', 'plausible_time', 'positive_duration']) AS rule_name,
           unnest([device_type IN ('phone', 'tablet', 'laptop', 'kiosk', 'scanner'),
                   install_date BETWEEN TIMESTAMP '2024-01-01' AND received_at,
                   CASE WHEN succeeded THEN duration_ms > 0 END]) AS valid
    FROM attempts
)
SELECT release_version, rule_name, count(valid) AS checked_rows, count(*) FILTER (valid) AS valid_rows,
       valid_rows / nullif(checked_rows, 0) AS share,
       CASE WHEN share IS NULL THEN 'no_data' WHEN share < 0.99 THEN 'fail'
            WHEN share < 0.998 THEN 'warn' ELSE 'pass' END AS check_status
FROM verdicts
GROUP BY 1, 2
