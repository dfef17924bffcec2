-- Values of order lines outside their accepted ranges.
WITH lines AS (SELECT DISTINCT * FROM raw_order_lines)
SELECT order_id, line_no, 'discount_rate' AS column_name, discount_rate::DECIMAL(28, 4) AS bad_value,
       if(discount_rate < 0, 'below', 'above') AS side
FROM lines
WHERE discount_rate NOT BETWEEN 0 AND 1
UNION ALL SELECT order_id, line_no, 'quantity', quantity, 'below' FROM lines WHERE quantity < 1
UNION ALL SELECT order_id, line_no, 'unit_price', unit_price, 'below' FROM lines WHERE unit_price < 0
