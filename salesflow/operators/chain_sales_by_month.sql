-- Invoiced amount per normalised retail chain and month.
SELECT CASE WHEN trim(bp.chain) <> '' THEN upper(trim(bp.chain)) END AS chain,
       CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
       COUNT(DISTINCT i.customer_code)::BIGINT AS customers, COUNT(DISTINCT i.invoice_id)::BIGINT AS invoices,
       CAST(coalesce(SUM(l.line_total), 0) AS DECIMAL(38,6)) AS amount
FROM invoice i
LEFT JOIN business_partner bp ON bp.customer_code = i.customer_code
LEFT JOIN (SELECT DISTINCT * FROM invoice_line) l ON l.invoice_id = i.invoice_id
GROUP BY 1, 2
