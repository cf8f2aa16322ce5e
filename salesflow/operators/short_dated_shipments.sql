-- Shipments of lots with fewer than 30 days left before expiry on the shipping date.
WITH ship AS (
  SELECT DISTINCT l.log_id, l.apply_type, CASE WHEN l.apply_type = 15 THEN 'delivery' ELSE 'invoice' END AS doc_type,
         l.doc_id, l.log_date, ll.item_code, ll.lot_id, ll.quantity, ll.lot_seq
  FROM stock_log l JOIN (SELECT DISTINCT * FROM stock_log_line WHERE quantity < 0) ll ON ll.log_id = l.log_id
  WHERE l.stock_effect = 1 AND l.apply_type IN (15, 13)
),
shipments AS (
  SELECT s.*, coalesce(d.delivery_number, i.invoice_number) AS doc_number,
         coalesce(d.doc_date, i.invoice_date) AS doc_date,
         coalesce(d.customer_code, i.customer_code) AS customer_code
  FROM ship s
  LEFT JOIN delivery d ON s.doc_type = 'delivery' AND d.delivery_id = s.doc_id
  LEFT JOIN invoice i ON s.doc_type = 'invoice' AND i.invoice_id = s.doc_id
)
SELECT s.log_id, MAX(s.apply_type) AS apply_type, MAX(s.doc_id) AS doc_id, MIN(s.item_code) AS item_code,
       s.lot_id, MAX(b.lot_number) AS lot_number, MAX(s.log_date) AS log_date, MAX(b.expiry_date) AS expiry_date,
       CAST(MAX(date_diff('day', CAST(s.log_date AS DATE), CAST(b.expiry_date AS DATE))) AS INTEGER) AS days_left,
       CAST(-SUM(s.quantity) AS DECIMAL(38,6)) AS shipped_qty
FROM shipments s JOIN lot b ON b.lot_id = s.lot_id
WHERE b.expiry_date IS NOT NULL
  AND date_diff('day', CAST(s.log_date AS DATE), CAST(b.expiry_date AS DATE)) < 30
GROUP BY s.log_id, s.lot_id
