-- Each customer's top account and the revenue of its whole family.
WITH RECURSIVE cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), tree(customer_id, root_id, depth) AS (
    SELECT customer_id, customer_id, 0 FROM cur_customers
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT customer_id FROM cur_customers)
    UNION ALL
    SELECT c.customer_id, root_id, depth + 1 FROM tree t JOIN cur_customers c ON c.parent_id = t.customer_id
), own AS (
    SELECT customer_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS own_revenue
    FROM cur_customers LEFT JOIN cur_orders USING (customer_id)
    GROUP BY 1
)
SELECT customer_id, root_id, depth, own_revenue,
       CASE WHEN root_id IS NOT NULL THEN sum(own_revenue) OVER (PARTITION BY root_id) END AS family_revenue
FROM own LEFT JOIN tree USING (customer_id)
