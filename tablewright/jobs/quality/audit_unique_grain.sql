-- Combinations of device, release and day in more than one install report.
SELECT device_id, release_version, install_date::DATE AS install_day, count(*) AS row_count
FROM raw_installs
GROUP BY 1, 2, 3
HAVING count(*) > 1
