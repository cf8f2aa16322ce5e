-- The 20 products with the highest invoiced amount in each month.
WITH m AS (
  SELECT l.item_code, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
         SUM(l.quantity) AS quantity, SUM(l.line_total) AS amount
  FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i ON i.invoice_id = l.invoice_id
  WHERE l.item_code IS NOT NULL
  GROUP BY ALL
)
SELECT month, rank, item_code, amount, quantity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY amount DESC, item_code ASC) AS INTEGER) AS rank FROM m
) t WHERE rank <= 20
