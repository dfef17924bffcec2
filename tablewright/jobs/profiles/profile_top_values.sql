-- The ten most frequent values in five columns of the install reports.
WITH cells AS (
    SELECT unnest(['device_id', 'device_type', 'region', 'release_version', 'succeeded']) AS column_name,
           unnest([device_id::TEXT, device_type, region, release_version, succeeded::TEXT]) AS value_text
    FROM raw_installs
)
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text))::INT AS value_rank,
       value_text, count(*) AS row_count, count(*) / (SELECT count(*) FROM raw_installs) AS share
FROM cells
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text
QUALIFY value_rank <= 10
