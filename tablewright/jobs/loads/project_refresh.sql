-- What each run would build, whether it may publish that, and the last published build as of each run.
WITH runs AS (SELECT unnest(['2024-04-01 06:00', '2024-04-10 06:00', '2024-07-01 06:00'])::TIMESTAMP AS run_at),
orders AS (
    SELECT run_at, customer_id, amount AS money FROM runs JOIN raw_orders ON loaded_at < run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, order_id ORDER BY updated_at DESC) = 1
), customers AS (SELECT DISTINCT run_at, customer_id FROM runs JOIN raw_customers ON loaded_at < run_at),
accounts AS (
    SELECT DISTINCT run_at, account_id, customer_id, mrr AS money
    FROM runs JOIN raw_subscriptions ON snapshot_date < run_at::DATE
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY run_at)
), sums AS (
    SELECT run_at, model_name, customer_id, sum(money) AS money
    FROM (SELECT 'revenue' AS model_name, * FROM orders
          UNION ALL BY NAME SELECT 'recurring' AS model_name, * FROM accounts)
    JOIN customers USING (run_at, customer_id)
    GROUP BY ALL
), built AS (
    SELECT run_at, model_name, money FROM sums
    UNION ALL SELECT run_at, 'overview', sum(money) FROM sums GROUP BY run_at, customer_id
    UNION ALL SELECT run_at, 'orders', money FROM orders
    UNION ALL SELECT run_at, 'customers', 0 FROM customers
    UNION ALL SELECT run_at, 'accounts', money FROM accounts
), outcomes AS (
    SELECT run_at, model_name,
           CASE WHEN run_at IN (SELECT run_at FROM accounts WHERE money IS NULL OR money < 0) THEN if_bad
                ELSE 'published' END AS outcome
    FROM runs, (VALUES ('orders', 'published'), ('customers', 'published'), ('revenue', 'published'),
                       ('accounts', 'blocked'), ('recurring', 'waiting'), ('overview', 'waiting')) m(model_name, if_bad)
), published AS (
    SELECT o.run_at AS built_at, o.model_name, count(b.run_at) AS row_count,
           coalesce(sum(money), 0)::DECIMAL(28, 2) AS total
    FROM outcomes o LEFT JOIN built b ON b.run_at = o.run_at AND b.model_name = o.model_name
    WHERE outcome = 'published' GROUP BY 1, 2
)
SELECT run_at, o.model_name, outcome, built_at, row_count, total
FROM outcomes o LEFT JOIN published p ON p.model_name = o.model_name AND built_at <= run_at
QUALIFY row_number() OVER (PARTITION BY run_at, o.model_name ORDER BY built_at DESC) = 1
