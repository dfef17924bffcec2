-- Customer months that differ once national accounts come in and cancelled orders go out.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), marked AS (
    SELECT customer_id, date_trunc('month', order_date)::TIMESTAMP AS order_month, coalesce(amount, 0) AS amount,
           channel IS DISTINCT FROM 'National' AS in_old, o.status IS DISTINCT FROM 'cancelled' AS in_new
    FROM cur_orders o JOIN cur_customers USING (customer_id)
    WHERE order_date IS NOT NULL
), compared AS (
    SELECT customer_id, order_month,
           nullif(count(*) FILTER (in_old), 0) AS old_orders,
           (sum(amount) FILTER (in_old))::DECIMAL(28, 2) AS old_revenue,
           nullif(count(*) FILTER (in_new), 0) AS new_orders,
           (sum(amount) FILTER (in_new))::DECIMAL(28, 2) AS new_revenue
    FROM marked
    GROUP BY 1, 2
)
SELECT customer_id, order_month,
       CASE WHEN old_orders IS NULL THEN 'added' WHEN new_orders IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       old_orders, old_revenue, new_orders, new_revenue
FROM compared
WHERE old_orders IS DISTINCT FROM new_orders OR old_revenue IS DISTINCT FROM new_revenue
