-- Five customer columns in their declared types, flagging numbers that do not convert.
WITH converted AS (
    SELECT *, try_cast(regexp_extract(customer_no, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT) AS number
    FROM raw_customers
)
SELECT customer_id, updated_at, number AS customer_no, signup_date::TIMESTAMP AS signup_date,
       credit_limit::DECIMAL(20, 4) AS credit_limit,
       converted.customer_no IS NOT NULL AND number IS NULL AS cast_failed
FROM converted
