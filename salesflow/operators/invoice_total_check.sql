-- Invoices whose stored total differs from their lines plus tax.
SELECT i.invoice_id, i.invoice_number, i.customer_code, i.invoice_total, i.tax_total,
       CAST(coalesce(l.s, 0) AS DECIMAL(38,6)) AS lines_total,
       CAST(i.invoice_total - (coalesce(l.s, 0) + i.tax_total) AS DECIMAL(38,6)) AS difference
FROM invoice i
LEFT JOIN (SELECT invoice_id, SUM(line_total) AS s FROM invoice_line GROUP BY invoice_id) l
       ON l.invoice_id = i.invoice_id
WHERE i.invoice_total - (coalesce(l.s, 0) + i.tax_total) <> 0
