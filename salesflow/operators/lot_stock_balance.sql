-- Received, issued and net quantity per lot and warehouse from stock-moving logs.
SELECT ll.lot_id, l.warehouse_code,
       CAST(SUM(CASE WHEN ll.quantity > 0 THEN ll.quantity ELSE 0 END) AS DECIMAL(38,6)) AS received_qty,
       CAST(-SUM(CASE WHEN ll.quantity < 0 THEN ll.quantity ELSE 0 END) AS DECIMAL(38,6)) AS issued_qty,
       CAST(SUM(ll.quantity) AS DECIMAL(38,6)) AS net_qty
FROM stock_log l JOIN stock_log_line ll ON ll.log_id = l.log_id
WHERE l.stock_effect = 1
GROUP BY ll.lot_id, l.warehouse_code
