-- How each delivered file's header compares with the agreed columns.
WITH files AS (
    SELECT file_name, ['order_id', 'customer_id', 'order_date', 'amount', 'note'] AS declared,
           coalesce(string_split(max(line_text) FILTER (line_no = 1), ','), []) AS found,
           count(*) FILTER (line_no > 1) AS data_lines
    FROM landing_lines
    GROUP BY file_name
), compared AS (
    SELECT *, list_filter(declared, lambda name: NOT list_contains(found, name)) AS missing FROM files
)
SELECT file_name,
       CASE WHEN len(missing) > 0 THEN 'broken' WHEN found = declared THEN 'match'
            WHEN found[1:5] = declared THEN 'extended' ELSE 'reordered' END AS verdict,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, data_lines
FROM compared
