-- Every delivered line below a header: its typed values, or why it is rejected.
WITH rules AS (
    SELECT array_to_string(list_transform(range(5), lambda n: '("(?:[^"]|"")*"|[^",]*)'), ',') AS shape
), fields AS (
    SELECT file_name, line_no,
           file_name IN (SELECT file_name FROM landing_lines
                         WHERE line_no = 1 AND line_text = 'order_id,customer_id,order_date,amount,note') AS agreed,
           regexp_full_match(line_text, shape) AS well_formed,
           list_transform(
               [regexp_extract(line_text, '^' || shape || '$', 1), regexp_extract(line_text, '^' || shape || '$', 2),
                regexp_extract(line_text, '^' || shape || '$', 3), regexp_extract(line_text, '^' || shape || '$', 4),
                regexp_extract(line_text, '^' || shape || '$', 5)],
               lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
           ) AS f
    FROM landing_lines, rules
    WHERE line_no > 1
), judged AS (
    SELECT *,
           CASE WHEN NOT agreed THEN 'header'
                WHEN NOT well_formed THEN 'shape'
                WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '[0-9]{1,18}')
                  OR NOT regexp_full_match(f[2], '[0-9]{1,18}')
                  OR NOT regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                  OR f[3] LIKE '0000%' OR (f[3] IS NOT NULL AND try_cast(f[3] AS TIMESTAMP) IS NULL)
                  OR NOT regexp_full_match(f[4], '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'value'
           END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN f END AS good
    FROM fields
)
SELECT file_name, line_no, good[1]::BIGINT AS order_id, good[2]::BIGINT AS customer_id,
       good[3]::TIMESTAMP AS order_date, good[4]::DECIMAL(18, 2) AS amount, good[5] AS note, reject_reason
FROM judged
