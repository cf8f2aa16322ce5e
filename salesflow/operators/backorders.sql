-- Open order lines still waiting for stock; overdue against 2026-07-01 00:00:00.
WITH sol AS (
  SELECT order_id, line_num, MIN(item_code) AS item_code, SUM(quantity) AS ordered_qty, MIN(ship_date) AS ship_date
  FROM (SELECT DISTINCT * FROM sales_order_line) t GROUP BY order_id, line_num
),
delivered AS (
  SELECT base_doc_id AS order_id, base_line AS line_num, SUM(quantity) AS delivered_qty
  FROM (SELECT DISTINCT * FROM delivery_line) t
  WHERE base_doc_id IS NOT NULL AND base_line IS NOT NULL GROUP BY 1, 2
)
SELECT s.order_id, o.order_number, o.customer_code, s.line_num, s.item_code, s.ship_date,
       CAST(s.ordered_qty - coalesce(d.delivered_qty, 0) AS DECIMAL(38,6)) AS open_qty,
       s.ship_date < TIMESTAMP '2026-07-01 00:00:00' AS overdue
FROM sales_order o
JOIN sol s ON s.order_id = o.order_id
LEFT JOIN delivered d ON d.order_id = s.order_id AND d.line_num = s.line_num
WHERE o.canceled = 'N' AND o.doc_status = 'O' AND s.item_code <> 'PAL'
  AND s.ordered_qty - coalesce(d.delivered_qty, 0) > 0
