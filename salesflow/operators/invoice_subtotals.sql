-- Invoice subtotal over all stored item lines.
SELECT invoice_id, SUM(line_total) AS invoice_subtotal FROM invoice_line GROUP BY invoice_id
