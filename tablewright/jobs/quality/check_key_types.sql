-- Per month of arrival, how many sites and customer numbers are plain integers that fit their types.
WITH versions AS (SELECT DISTINCT * FROM raw_customers), cells(loaded_at, column_name, text, fits) AS (
    SELECT loaded_at, 'site', site, try_cast(site AS SMALLINT) IS NOT NULL FROM versions
    UNION ALL SELECT loaded_at, 'customer_no', customer_no, try_cast(customer_no AS INT) IS NOT NULL FROM versions
)
SELECT date_trunc('month', loaded_at)::DATE AS month_start, column_name, count(text) AS checked_rows,
       count(*) FILTER (fits AND regexp_full_match(text, '[+-]?[0-9]+')) AS numeric_rows,
       CASE WHEN checked_rows = 0 THEN 'no_data' WHEN numeric_rows < checked_rows THEN 'warn' ELSE 'pass' END
           AS check_status
FROM cells
GROUP BY 1, 2
