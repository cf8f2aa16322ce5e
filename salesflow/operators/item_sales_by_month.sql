-- Invoiced quantity and amount per product and month, repeated rows counted once.
SELECT l.item_code, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
       COUNT(DISTINCT l.invoice_id)::BIGINT AS invoices, SUM(l.quantity) AS quantity, SUM(l.line_total) AS amount
FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i ON i.invoice_id = l.invoice_id
GROUP BY ALL
