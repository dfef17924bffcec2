-- Lines per price and discount, with both shown as text.
WITH lines AS (SELECT DISTINCT * FROM raw_order_lines), counted AS (
    SELECT unit_price, discount_rate, count(*) AS line_count,
           (abs(unit_price)::DECIMAL(28, 2) * 100)::BIGINT AS cents, (abs(discount_rate) * 10000)::BIGINT AS points
    FROM lines
    GROUP BY 1, 2
)
SELECT unit_price, discount_rate,
       if(unit_price < 0, '-', '') || format('${:,}.{:02d}', cents // 100, cents % 100) AS price_label,
       if(discount_rate < 0, '-', '') || format('{:,}.{:02d}%', points // 100, points % 100) AS discount_label,
       line_count
FROM counted
