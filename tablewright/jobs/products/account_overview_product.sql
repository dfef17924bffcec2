-- Each customer's orders, current recurring revenue and quotes.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), cur_customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), days AS (SELECT DISTINCT * FROM raw_subscriptions)
SELECT customer_id, customer_tier, region, o.*, s.*, q.*
FROM cur_customers c,
LATERAL (SELECT count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue,
                max(order_date) AS last_order_at
         FROM cur_orders WHERE cur_orders.customer_id = c.customer_id) o,
LATERAL (SELECT coalesce(sum(mrr), 0)::DECIMAL(28, 2) AS current_mrr
         FROM days
         WHERE days.customer_id = c.customer_id AND snapshot_date = (SELECT max(snapshot_date) FROM days)) s,
LATERAL (SELECT count(*) AS quote_count, count(*) FILTER (accepted) AS accepted_quotes
         FROM price_quotes WHERE price_quotes.customer_id = c.customer_id) q
