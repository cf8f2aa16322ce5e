-- Every lot's movements summed by kind, and what its warehouses list.
WITH moves AS (
  SELECT s.lot_id, l.apply_type, s.quantity
  FROM (SELECT DISTINCT * FROM stock_log_line) s JOIN stock_log l ON l.log_id = s.log_id WHERE l.stock_effect = 1
), sums AS (
  SELECT t.lot_id, t.item_code, t.lot_number,
         COALESCE((SELECT SUM(quantity) FROM moves m WHERE m.lot_id = t.lot_id AND apply_type = 59), 0)::DECIMAL(38,6) AS produced_qty,
         COALESCE((SELECT -SUM(quantity) FROM moves m WHERE m.lot_id = t.lot_id AND apply_type IN (13, 15)), 0)::DECIMAL(38,6) AS shipped_qty,
         COALESCE((SELECT SUM(quantity) FROM moves m WHERE m.lot_id = t.lot_id AND apply_type NOT IN (13, 15, 59)), 0)::DECIMAL(38,6) AS other_qty,
         COALESCE(list_sum(list_transform(t.warehouses, lambda w: w.on_hand)), 0)::DECIMAL(38,6) AS on_hand_qty
  FROM lot t
)
SELECT *, (produced_qty - shipped_qty + other_qty - on_hand_qty)::DECIMAL(38,6) AS missing_qty FROM sums
