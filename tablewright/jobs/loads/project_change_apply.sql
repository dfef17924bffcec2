-- Every model as each plan defines it, beside what that plan has to do to it.
WITH plans AS (SELECT unnest([1, 2, 3, 4]) AS plan_no),
orders AS (
    SELECT * FROM plans,
         (FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
    WHERE plan_no < 3 OR status IS DISTINCT FROM 'cancelled'
), customers AS (
    SELECT * FROM plans,
         (FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
    WHERE plan_no < 2 OR channel IS DISTINCT FROM 'National'
), lines AS (SELECT * FROM plans, (SELECT DISTINCT * FROM raw_order_lines)),
revenue AS (
    SELECT plan_no, customer_id, customer_tier, sum(amount) AS amount
    FROM orders JOIN customers USING (plan_no, customer_id) GROUP BY ALL
), built AS (
    SELECT plan_no, 'revenue' AS model_name, amount AS worth FROM revenue
    UNION ALL SELECT plan_no, 'orders', amount FROM orders
    UNION ALL SELECT plan_no, 'customers', 0 FROM customers
    UNION ALL SELECT plan_no, 'lines', quantity FROM lines
    UNION ALL SELECT plan_no, 'tiers', sum(amount) FROM revenue GROUP BY plan_no, customer_tier
    UNION ALL SELECT plan_no, 'units', sum(quantity) FROM lines SEMI JOIN orders USING (plan_no, order_id)
    GROUP BY plan_no, product_id
), actions AS (
    SELECT plan_no, model_name, by_plan[plan_no] AS action
    FROM plans, (VALUES ('orders', ['added', 'kept', 'changed', 'kept']),
                        ('customers', ['added', 'changed', 'kept', 'kept']),
                        ('lines', ['added', 'kept', 'kept', 'kept']),
                        ('revenue', ['added', 'downstream', 'downstream', 'kept']),
                        ('tiers', ['added', 'downstream', 'downstream', 'kept']),
                        ('units', ['added', 'kept', 'downstream', 'kept'])) m(model_name, by_plan)
)
SELECT plan_no, model_name, action,
       max(if(action = 'kept', 0, plan_no)) OVER (PARTITION BY model_name ORDER BY plan_no) AS built_by,
       coalesce(row_count, 0) AS row_count, coalesce(total, 0)::DECIMAL(38, 2) AS total
FROM actions
LEFT JOIN (SELECT plan_no, model_name, count(*) AS row_count, sum(worth) AS total FROM built GROUP BY ALL)
USING (plan_no, model_name)
