-- Lots held after their expiry date, as of 2026-07-01 00:00:00.
SELECT lot_id, item_code, lot_number, expiry_date, w.warehouse_code, w.on_hand,
       CAST(date_diff('day', CAST(expiry_date AS DATE), DATE '2026-07-01') AS INTEGER) AS days_expired
FROM (SELECT lot_id, item_code, lot_number, expiry_date, unnest(warehouses) AS w FROM lot
      WHERE expiry_date < TIMESTAMP '2026-07-01 00:00:00') t
WHERE w.on_hand > 0
