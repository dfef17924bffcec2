-- Three numeric columns in 20 bins of equal width, counted in hundredths.
WITH cells(column_name, cents) AS (
    SELECT 'amount', (amount::DECIMAL(28, 2) * 100)::HUGEINT FROM raw_orders
    UNION ALL SELECT 'unit_price', (unit_price::DECIMAL(28, 2) * 100)::HUGEINT FROM raw_order_lines
    UNION ALL SELECT 'duration_ms', duration_ms::HUGEINT * 100 FROM raw_installs
), bins AS (
    SELECT column_name, min(cents) AS low, max(cents) - min(cents) AS span,
           unnest(generate_series(1, if(max(cents) = min(cents), 1, 20)))::INT AS bin_no
    FROM cells
    WHERE cents IS NOT NULL
    GROUP BY 1
)
SELECT column_name, bin_no, ((20 * low + (bin_no - 1) * span) * 0.0005)::DECIMAL(28, 4) AS lower_edge,
       ((20 * low + bin_no * span) * 0.0005)::DECIMAL(28, 4) AS upper_edge,
       count(*) FILTER (20 * (cents - low) >= (bin_no - 1) * span
                        AND (20 * (cents - low) < bin_no * span OR bin_no = 20 OR span = 0)) AS row_count
FROM bins JOIN cells USING (column_name)
GROUP BY 1, 2, 3, 4
