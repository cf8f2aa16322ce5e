-- One row per warehouse listed on a lot.
SELECT lot_id, w.warehouse_code, w.on_hand
FROM (SELECT lot_id, unnest(warehouses) AS w FROM lot) t
