-- Install outcomes through both schema versions; rows loaded under the first have no region.
SELECT DISTINCT install_id, release_version,
       CASE WHEN received_at >= TIMESTAMP '2024-04-01' THEN region END AS region,
       CASE WHEN succeeded THEN 'success' WHEN NOT succeeded THEN 'failure' ELSE 'unknown' END AS outcome,
       succeeded, CASE WHEN received_at < TIMESTAMP '2024-04-01' THEN 1 ELSE 2 END AS loaded_version
FROM raw_installs
