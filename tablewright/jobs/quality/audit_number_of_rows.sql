-- Delivered files of fewer than twenty lines.
SELECT file_name, count(*) AS row_count FROM landing_lines GROUP BY 1 HAVING count(*) < 20
