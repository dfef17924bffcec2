-- Match rate, fan-out and size of four joins, from the count of each key on both sides.
WITH per_key(left_table, right_table, key_column, lefts, rights) AS (
    SELECT 'raw_orders', 'raw_customers', 'customer_id', l.n, r.n
    FROM (SELECT customer_id, count(*) AS n FROM raw_orders GROUP BY 1) l
    FULL JOIN (SELECT customer_id, count(*) AS n FROM raw_customers GROUP BY 1) r USING (customer_id)
    UNION ALL
    SELECT 'raw_order_lines', 'raw_orders', 'order_id', l.n, r.n
    FROM (SELECT order_id, count(*) AS n FROM raw_order_lines GROUP BY 1) l
    FULL JOIN (SELECT order_id, count(*) AS n FROM raw_orders GROUP BY 1) r USING (order_id)
    UNION ALL
    SELECT 'raw_order_lines', 'raw_products', 'product_id', l.n, r.n
    FROM (SELECT product_id, count(*) AS n FROM raw_order_lines GROUP BY 1) l
    FULL JOIN (SELECT product_id, count(*) AS n FROM raw_products GROUP BY 1) r USING (product_id)
    UNION ALL
    SELECT 'raw_order_lines', 'price_quotes', 'product_id', l.n, r.n
    FROM (SELECT product_id, count(*) AS n FROM raw_order_lines GROUP BY 1) l
    FULL JOIN (SELECT product_id, count(*) AS n FROM price_quotes GROUP BY 1) r USING (product_id)
), proposed(left_table, right_table, key_column) AS (
    VALUES ('raw_orders', 'raw_customers', 'customer_id'),
           ('raw_order_lines', 'raw_orders', 'order_id'),
           ('raw_order_lines', 'raw_products', 'product_id'),
           ('raw_order_lines', 'price_quotes', 'product_id')
)
SELECT left_table, right_table, key_column, coalesce(sum(lefts), 0)::BIGINT AS left_rows,
       coalesce(sum(lefts) FILTER (rights > 0), 0)::BIGINT AS matched_left_rows,
       matched_left_rows / nullif(left_rows, 0) AS match_rate,
       coalesce(sum(rights) FILTER (lefts IS NULL), 0)::BIGINT AS unmatched_right_rows,
       coalesce(sum(lefts * rights), 0)::BIGINT AS joined_rows,
       coalesce(max(rights) FILTER (lefts > 0), 0) AS max_fan_out
FROM proposed LEFT JOIN per_key USING (left_table, right_table, key_column)
GROUP BY 1, 2, 3
