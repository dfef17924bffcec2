-- The share of customer values that have their required format.
WITH cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), formats(n, column_name, pattern) AS (
    VALUES (1, 'email', '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+'), (2, 'site', '[0-9]{1,4}'),
           (3, 'customer_no', '[0-9]{1,7}'), (4, 'order_flag', 'Y|N')
), verdicts AS (
    SELECT column_name, regexp_full_match([email, site, customer_no, order_flag][n], pattern) AS conforms
    FROM formats LEFT JOIN cur_customers ON true
)
SELECT column_name, count(conforms) AS checked_rows, count(*) FILTER (conforms) AS conforming_rows,
       conforming_rows / nullif(checked_rows, 0) AS share,
       CASE WHEN share IS NULL THEN 'no_data' WHEN share < 0.98 THEN 'fail'
            WHEN share < 0.995 THEN 'warn' ELSE 'pass' END AS check_status
FROM verdicts
GROUP BY 1
