-- Dated orders by their customer's account of greatest revenue in the last snapshot at or before the order.
WITH orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), placed AS (
    SELECT order_id, customer_id, order_date, amount,
           (SELECT max(snapshot_date) FROM (SELECT DISTINCT snapshot_date FROM raw_subscriptions)
            WHERE snapshot_date <= order_date) AS snapshot_date
    FROM orders WHERE order_date IS NOT NULL
), matched AS (
    SELECT * FROM placed LEFT JOIN raw_subscriptions USING (customer_id, snapshot_date)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY mrr DESC NULLS LAST, account_id DESC) = 1
)
SELECT date_trunc('month', order_date)::TIMESTAMP AS order_month, account_id IS NOT NULL AS subscribed, plan_type,
       count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM matched
GROUP BY 1, 2, 3
