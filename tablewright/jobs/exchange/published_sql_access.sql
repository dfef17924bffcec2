-- Orders per month and site in the last build without a repeated order, after each of three offers.
WITH builds AS (
    (SELECT 1 AS build_no, * FROM raw_orders WHERE loaded_at < '2024-03-01'
     QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
    UNION ALL SELECT 2, * FROM raw_orders WHERE loaded_at < '2024-05-01'
    UNION ALL (SELECT 3, * FROM raw_orders
               QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
), offers AS (
    SELECT offer_no, count(order_id) = count(DISTINCT order_id) AS published
    FROM (VALUES (1), (2), (3)) o(offer_no) LEFT JOIN builds ON build_no = offer_no
    GROUP BY 1
)
SELECT offer_no, date_trunc('month', order_date)::TIMESTAMP AS order_month, site, published,
       count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM offers JOIN builds ON build_no = CASE WHEN published THEN offer_no ELSE offer_no - 1 END
GROUP BY 1, 2, 3, 4
