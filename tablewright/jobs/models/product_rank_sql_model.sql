-- Products ranked by units sold within each month and product type.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), lines AS (SELECT DISTINCT * FROM raw_order_lines), monthly AS (
    SELECT date_trunc('month', order_date)::TIMESTAMP AS order_month, l.product_id, product_type,
           sum(quantity)::BIGINT AS units
    FROM lines l JOIN cur_orders USING (order_id) JOIN raw_products p ON p.product_id = l.product_id
    WHERE quantity >= 1 AND order_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, (row_number() OVER (peers ORDER BY units DESC, product_id))::INT AS row_no,
       (rank() OVER (peers ORDER BY units DESC))::INT AS units_rank,
       (dense_rank() OVER (peers ORDER BY units DESC))::INT AS dense_units_rank,
       percent_rank() OVER (peers ORDER BY units DESC) AS rank_share
FROM monthly
WINDOW peers AS (PARTITION BY order_month, product_type)
