-- Reported businesses under a padded site and customer number, with their order totals.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)
SELECT lpad(c.site, 4, '0') || lpad(customer_no, 7, '0') AS customer_key,
       count(DISTINCT c.customer_id) AS customer_count,
       first(customer_tier ORDER BY c.customer_id DESC) AS customer_tier,
       count(order_id) AS order_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue,
       max(order_date) AS last_order_at
FROM cur_customers c LEFT JOIN cur_orders o ON o.customer_id = c.customer_id
WHERE c.status = 'Active' AND order_flag = 'Y' AND channel <> 'National'
  AND length(c.site) BETWEEN 1 AND 4 AND length(customer_no) BETWEEN 1 AND 7
GROUP BY 1
