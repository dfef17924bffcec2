-- Distinct, retained and new buyers, counted directly from the orders.
WITH cur_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), bought AS (
    SELECT DISTINCT granularity, step, date_trunc(granularity, order_date) AS period_start, all_sites,
           if(all_sites, NULL, site) AS site, customer_id
    FROM cur_orders, (VALUES (true), (false)) s(all_sites),
         (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH), ('quarter', INTERVAL 3 MONTH))
         g(granularity, step)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), in_turn AS (
    SELECT *, lag(period_start) OVER (PARTITION BY granularity, all_sites, site, customer_id ORDER BY period_start)
              AS last_bought
    FROM bought
)
SELECT granularity, period_start, all_sites, site, count(*) AS buyers,
       count(*) FILTER (last_bought + step = period_start) AS retained_buyers,
       count(*) FILTER (last_bought IS NULL) AS new_buyers
FROM in_turn
GROUP BY 1, 2, 3, 4
