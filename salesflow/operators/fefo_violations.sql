-- Shipments made while another lot of the product with an earlier expiry had a positive
-- balance in the shipment's warehouse just before it, by direct comparison.
WITH ledger AS (
  SELECT l.log_id, l.log_date, l.apply_type, l.warehouse_code AS wh, ll.item_code, ll.lot_id, ll.quantity
  FROM stock_log l JOIN stock_log_line ll ON ll.log_id = l.log_id
  WHERE l.stock_effect = 1
),
ship AS (
  SELECT DISTINCT s.log_id, s.lot_id, s.item_code, s.wh, s.log_date, b.expiry_date AS e
  FROM ledger s JOIN lot b ON b.lot_id = s.lot_id
  WHERE s.quantity < 0 AND s.apply_type IN (15, 13) AND b.expiry_date IS NOT NULL
),
balance AS (
  SELECT s.log_id, s.lot_id, s.item_code, s.wh, s.log_date, s.e, o.lot_id AS other,
         (SELECT coalesce(SUM(x.quantity), 0) FROM ledger x
           WHERE x.lot_id = o.lot_id AND x.wh = s.wh
             AND (x.log_date < s.log_date OR (x.log_date = s.log_date AND x.log_id < s.log_id))) AS bal
  FROM ship s JOIN lot o ON o.item_code = s.item_code AND o.expiry_date < s.e
),
per_row AS (
  SELECT log_id, lot_id, item_code, wh, log_date, e, COUNT(DISTINCT other) AS older
  FROM balance WHERE bal > 0
  GROUP BY log_id, lot_id, item_code, wh, log_date, e
)
SELECT log_id, lot_id, MIN(item_code) AS item_code, MIN(wh) AS warehouse_code, MIN(log_date) AS log_date,
       MIN(e) AS expiry_date, MAX(older)::BIGINT AS older_lots
FROM per_row GROUP BY log_id, lot_id
