-- Email addresses held by more than one customer.
WITH cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT email, count(*) AS customer_count, min(customer_id) AS first_customer_id
FROM cur_customers
WHERE email IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
