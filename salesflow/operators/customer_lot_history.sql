-- Per customer, product and lot: quantity received and first and last shipment.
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
SELECT s.customer_code, s.item_code, s.lot_id, b.lot_number,
       CAST(-SUM(s.quantity) AS DECIMAL(38,6)) AS shipped_qty, MIN(s.log_date) AS first_ship, MAX(s.log_date) AS last_ship
FROM shipments s LEFT JOIN lot b ON b.lot_id = s.lot_id
WHERE s.customer_code IS NOT NULL
GROUP BY s.customer_code, s.item_code, s.lot_id, b.lot_number
