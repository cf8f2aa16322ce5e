-- Invoiced price sequence per customer and product with the change from the previous line.
SELECT customer_code, item_code, invoice_id, line_num, invoice_date, price, previous_price,
       CAST(price - previous_price AS DECIMAL(38,6)) AS price_change
FROM (
  SELECT i.customer_code, l.item_code, l.invoice_id, l.line_num, i.invoice_date, l.price,
         lag(l.price) OVER (PARTITION BY i.customer_code, l.item_code
                            ORDER BY i.invoice_date, l.invoice_id, l.line_num, l.price) AS previous_price
  FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i ON i.invoice_id = l.invoice_id
  WHERE l.item_code IS NOT NULL AND l.price IS NOT NULL
) t
