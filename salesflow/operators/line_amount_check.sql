-- Invoice lines whose amount is more than a cent off quantity x price rounded to cents.
SELECT invoice_id, line_num, item_code, quantity, price, line_total,
       CAST(round(quantity * price, 2) AS DECIMAL(38,6)) AS expected_total,
       CAST(line_total - round(quantity * price, 2) AS DECIMAL(38,6)) AS difference
FROM invoice_line
WHERE quantity IS NOT NULL AND price IS NOT NULL AND line_total IS NOT NULL
  AND abs(line_total - round(quantity * price, 2)) > 0.01
