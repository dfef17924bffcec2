-- Days on which the orders of known customers do not add up to all orders.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), marked AS (
    SELECT *, customer_id IN (SELECT customer_id FROM raw_customers) AS known FROM cur_orders
)
SELECT order_date::DATE AS order_day, count(*) FILTER (known) AS model_orders, count(*) AS source_orders,
       coalesce(sum(amount) FILTER (known), 0) AS model_revenue, coalesce(sum(amount), 0) AS source_revenue,
       model_revenue - source_revenue AS difference
FROM marked
WHERE order_date IS NOT NULL
GROUP BY 1
HAVING model_orders <> source_orders OR difference <> 0
