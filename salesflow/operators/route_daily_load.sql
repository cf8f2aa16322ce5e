-- Daily load per route: invoices, lines, dozens and amount, repeated rows counted once.
SELECT i.route_code, CAST(i.invoice_date AS DATE) AS day,
       COUNT(DISTINCT l.invoice_id)::BIGINT AS invoices, COUNT(*)::BIGINT AS item_lines,
       CAST(coalesce(SUM(CAST(l.quantity * coalesce(it.dozens, 0) AS DECIMAL(38,6))), 0) AS DECIMAL(38,6)) AS dozens,
       SUM(l.line_total) AS amount
FROM (SELECT DISTINCT * FROM invoice_line) l
JOIN invoice i ON i.invoice_id = l.invoice_id
LEFT JOIN item it ON it.item_code = l.item_code
GROUP BY 1, 2
