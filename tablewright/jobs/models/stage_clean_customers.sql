-- Current customers with tidy text and their number of versions.
WITH cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), tidy AS (
    SELECT customer_id, signup_date,
           nullif(trim(regexp_replace(COLUMNS(['customer_name', 'email', 'customer_tier', 'status']), ' +', ' ', 'g'),
                       ' '), '')
    FROM cur_customers
), lowered AS (
    SELECT customer_id, customer_name,
           translate(COLUMNS(['email', 'customer_tier', 'status']),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           signup_date::TIMESTAMP AS signup_at
    FROM tidy
)
SELECT *, status IS NOT DISTINCT FROM 'active' AS is_active,
       (SELECT count(DISTINCT updated_at) FROM raw_customers r WHERE r.customer_id = l.customer_id) AS version_count
FROM lowered l
