-- Each order's credit decision, replayed one order at a time per customer and month.
WITH RECURSIVE cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), claims AS MATERIALIZED (
    SELECT order_id, customer_id, date_trunc('month', order_date) AS month, credit_limit,
           CASE WHEN o.status IS DISTINCT FROM 'cancelled' THEN amount END AS claim,
           row_number() OVER (PARTITION BY customer_id, month ORDER BY order_date, order_id) AS place
    FROM cur_orders o LEFT JOIN cur_customers USING (customer_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), replay(order_id, customer_id, month, place, decision, credit_used) AS (
    SELECT NULL::BIGINT, customer_id, month, 0::BIGINT, NULL::TEXT, 0::DECIMAL(28, 2) FROM claims WHERE place = 1
    UNION ALL
    SELECT c.order_id, c.customer_id, c.month, c.place,
           CASE WHEN claim IS NULL THEN 'skipped' WHEN credit_used + claim > credit_limit THEN 'held'
                ELSE 'approved' END,
           CASE WHEN claim IS NULL OR credit_used + claim > credit_limit THEN credit_used
                ELSE greatest(credit_used + claim, 0) END
    FROM replay r JOIN claims c ON c.customer_id = r.customer_id AND c.month = r.month AND c.place = r.place + 1
)
SELECT order_id, customer_id, decision, credit_used FROM replay WHERE place > 0
