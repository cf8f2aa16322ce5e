-- Each month's stock summed anew from all movements before its end.
WITH moves AS (
  SELECT s.item_code, l.warehouse_code, s.quantity, l.log_date, l.created_at
  FROM stock_log l JOIN stock_log_line s ON s.log_id = l.log_id WHERE l.stock_effect = 1 AND l.log_date IS NOT NULL
), months AS (
  SELECT item_code, warehouse_code,
         unnest(generate_series(date_trunc('month', MIN(log_date))::TIMESTAMP, TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS m
  FROM moves GROUP BY item_code, warehouse_code
)
SELECT c.item_code, c.warehouse_code, c.m::DATE AS month,
       SUM(v.quantity)::DECIMAL(38,6) AS closing_qty,
       COALESCE(SUM(v.quantity) FILTER (WHERE v.created_at < c.m + INTERVAL 1 MONTH), 0)::DECIMAL(38,6) AS booked_qty
FROM months c JOIN moves v ON v.item_code IS NOT DISTINCT FROM c.item_code
 AND v.warehouse_code IS NOT DISTINCT FROM c.warehouse_code AND v.log_date < c.m + INTERVAL 1 MONTH
GROUP BY ALL
