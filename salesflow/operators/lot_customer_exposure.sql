-- Per lot: customers and documents reached, quantity shipped, first and last shipment.
-- A shipment row is one distinct issuing lot line of a stock-moving delivery or invoice log.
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
SELECT b.lot_id, b.item_code, b.lot_number,
       COUNT(DISTINCT s.customer_code)::BIGINT AS customers,
       COUNT(DISTINCT CASE WHEN s.doc_id IS NOT NULL THEN s.doc_type || ':' || s.doc_id END)::BIGINT AS documents,
       CAST(coalesce(-SUM(s.quantity), 0) AS DECIMAL(38,6)) AS shipped_qty,
       MIN(s.log_date) AS first_ship, MAX(s.log_date) AS last_ship
FROM lot b LEFT JOIN shipments s ON s.lot_id = b.lot_id
GROUP BY b.lot_id, b.item_code, b.lot_number, b.lot_seq, b.mfg_date, b.expiry_date, b.lot_attribute, b.warehouses
