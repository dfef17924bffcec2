-- Monthly revenue of active customers per region, under the exact and the forgiving reading of their status.
WITH orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), customers AS (
    SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), months AS (
    SELECT date_trunc('month', order_date)::TIMESTAMP AS period_start, region,
           coalesce(sum(amount) FILTER (c.status = 'Active'), 0)::DECIMAL(28, 2) AS current_revenue,
           coalesce(sum(amount) FILTER (lower(trim(c.status, ' ')) = 'active'), 0)::DECIMAL(28, 2) AS proposed_revenue,
           proposed_revenue - current_revenue AS shift
    FROM orders LEFT JOIN customers c USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
), cents AS (
    SELECT *, abs(shift * 100)::HUGEINT AS part, nullif(abs(current_revenue * 100)::HUGEINT, 0) AS whole FROM months
)
SELECT * EXCLUDE (part, whole),
       ((sign(shift) * sign(current_revenue) * ((20000 * part + whole) // (2 * whole)))::DECIMAL(28, 0) * 0.0001)
           ::DECIMAL(28, 4) AS relative_shift
FROM cents
