-- Value of ordered but undelivered goods per customer on open orders.
WITH sol AS (
  SELECT order_id, line_num, MIN(item_code) AS item_code, SUM(quantity) AS ordered_qty, MAX(price) AS price
  FROM (SELECT DISTINCT * FROM sales_order_line) t GROUP BY order_id, line_num
),
delivered AS (
  SELECT base_doc_id AS order_id, base_line AS line_num, SUM(quantity) AS delivered_qty
  FROM (SELECT DISTINCT * FROM delivery_line) t
  WHERE base_doc_id IS NOT NULL AND base_line IS NOT NULL GROUP BY 1, 2
),
open_lines AS (
  SELECT o.customer_code, s.order_id, s.price,
         CAST(s.ordered_qty - coalesce(d.delivered_qty, 0) AS DECIMAL(38,6)) AS open_qty
  FROM sales_order o
  JOIN sol s ON s.order_id = o.order_id
  LEFT JOIN delivered d ON d.order_id = s.order_id AND d.line_num = s.line_num
  WHERE o.canceled = 'N' AND o.doc_status = 'O' AND s.item_code <> 'PAL'
)
SELECT customer_code, COUNT(DISTINCT order_id)::BIGINT AS orders, COUNT(*)::BIGINT AS lines,
       CAST(SUM(CAST(open_qty * price AS DECIMAL(38,6))) AS DECIMAL(38,6)) AS open_value
FROM open_lines WHERE open_qty > 0
GROUP BY customer_code
