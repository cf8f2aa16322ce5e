-- Recall of every lot made in the month before the report date 2026-07-01: each
-- shipping document of those lots with the quantity shipped.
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
SELECT b.item_code, b.lot_number, b.lot_id, s.doc_type, s.doc_id, MAX(s.doc_number) AS doc_number,
       MAX(s.doc_date) AS doc_date, MAX(s.customer_code) AS customer_code,
       CAST(-SUM(s.quantity) AS DECIMAL(38,6)) AS shipped_qty
FROM lot b
JOIN shipments s ON s.lot_id = b.lot_id
WHERE (b.item_code, b.lot_number) IN (
  SELECT (item_code, lot_number) FROM lot
  WHERE mfg_date >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 MONTH
    AND mfg_date < TIMESTAMP '2026-07-01 00:00:00')
GROUP BY b.item_code, b.lot_number, b.lot_id, s.doc_type, s.doc_id
