-- The weekly share of finished installs that failed, by release and device type.
WITH attempts AS (SELECT DISTINCT * FROM raw_installs), weeks AS (
    SELECT date_trunc('week', install_date)::TIMESTAMP AS period_start, release_version, device_type,
           count(*) FILTER (NOT succeeded) AS failed, count(succeeded) AS finished
    FROM attempts
    WHERE install_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT period_start, release_version, device_type, failed AS failed_installs, finished AS finished_installs,
       (sign(failed) * (((abs(failed) * 20000)::HUGEINT + finished) // nullif(2 * finished, 0))
           * 0.0001)::DECIMAL(28, 4) AS failure_rate
FROM weeks
