-- A hashed identifier and the number of attempts per device, release and day.
SELECT device_id, release_version, install_date::DATE AS install_day,
       sha256(coalesce(length(device_id::TEXT) || ':' || device_id::TEXT, '-')
              || coalesce(length(release_version) || ':' || release_version, '-')
              || coalesce(length(install_day::TEXT) || ':' || install_day::TEXT, '-')) AS grain_key,
       count(DISTINCT install_id) AS attempt_count
FROM raw_installs
GROUP BY 1, 2, 3
