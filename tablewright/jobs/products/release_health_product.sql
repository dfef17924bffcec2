-- Install attempts and their success rate per device, release and day.
WITH attempts AS (SELECT DISTINCT * FROM raw_installs), placed AS (
    SELECT device_id, release_version, install_date::DATE::TIMESTAMP AS install_day, device_type, region,
           count(*) OVER grain AS total_installs,
           count(*) FILTER (succeeded) OVER grain AS successes
    FROM attempts
    WHERE device_id IS NOT NULL AND release_version IS NOT NULL AND install_date IS NOT NULL
    WINDOW grain AS (PARTITION BY device_id, release_version, install_date::DATE)
    QUALIFY row_number() OVER (grain ORDER BY install_date DESC, install_id DESC) = 1
)
SELECT * EXCLUDE (successes), successes AS successful_installs,
       (sign(successes) * (((abs(successes) * 20000)::HUGEINT + total_installs) // nullif(2 * total_installs, 0))
           * 0.0001)::DECIMAL(28, 4) AS release_success_rate
FROM placed
