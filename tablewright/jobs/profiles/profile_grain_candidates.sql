-- Whether each of five column sets identifies an install attempt.
WITH attempts AS (SELECT DISTINCT * FROM raw_installs), candidates(n, candidate) AS (
    VALUES (1, 'install_id'), (2, 'device_id'), (3, 'device_id,release_version'),
           (4, 'device_id,release_version,install_day'), (5, 'device_id,install_date')
), keyed AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS n,
           unnest([[install_id::TEXT], [device_id::TEXT], [device_id::TEXT, release_version],
                   [device_id::TEXT, release_version, install_date::DATE::TEXT],
                   [device_id::TEXT, install_date::TEXT]]) AS parts
    FROM attempts
), sizes AS (
    SELECT n, list_count(parts) < len(parts) AS has_null, count(*) AS size FROM keyed GROUP BY n, parts
)
SELECT candidate, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS distinct_keys,
       coalesce(sum(size) FILTER (has_null), 0)::BIGINT AS null_key_rows, coalesce(max(size), 0) AS max_rows_per_key,
       distinct_keys = row_count AND null_key_rows = 0 AS is_grain
FROM candidates LEFT JOIN sizes USING (n)
GROUP BY 1
