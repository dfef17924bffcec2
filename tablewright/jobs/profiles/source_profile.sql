-- Null and distinct counts, and latest times, of every column of three tables.
WITH profiles AS (
    SELECT 'raw_orders' AS table_name, column_name, unnest(figures)
    FROM (
        UNPIVOT (
            SELECT {'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
                    'distinct_count': count(DISTINCT COLUMNS(*)), 'greatest_value': max(COLUMNS(*))::TEXT}
            FROM raw_orders
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures
    )
    UNION ALL
    SELECT 'raw_customers' AS table_name, column_name, unnest(figures)
    FROM (
        UNPIVOT (
            SELECT {'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
                    'distinct_count': count(DISTINCT COLUMNS(*)), 'greatest_value': max(COLUMNS(*))::TEXT}
            FROM raw_customers
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures
    )
    UNION ALL
    SELECT 'raw_products' AS table_name, column_name, unnest(figures)
    FROM (
        UNPIVOT (
            SELECT {'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)),
                    'distinct_count': count(DISTINCT COLUMNS(*)), 'greatest_value': max(COLUMNS(*))::TEXT}
            FROM raw_products
        ) ON COLUMNS(*) INTO NAME column_name VALUE figures
    )
)
SELECT * EXCLUDE (greatest_value), null_count / nullif(row_count, 0) AS null_share,
       distinct_count / nullif(row_count, 0) AS distinct_share,
       CASE WHEN column_name IN ('order_date', 'signup_date', 'launched_on', 'updated_at', 'loaded_at')
            THEN greatest_value::TIMESTAMP END AS latest_at
FROM profiles
