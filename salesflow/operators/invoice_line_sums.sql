-- Quantity and amount per invoice line number.
SELECT invoice_id, line_num, SUM(quantity) AS line_qty_sum, SUM(line_total) AS line_total_sum
FROM invoice_line GROUP BY invoice_id, line_num
