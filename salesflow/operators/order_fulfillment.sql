-- Ordered, delivered and invoiced quantity per order line, linked line to line,
-- identical repeated rows counted once.
WITH sol AS (
  SELECT order_id, line_num, MIN(item_code) AS item_code, SUM(quantity) AS ordered_qty
  FROM (SELECT DISTINCT * FROM sales_order_line) t GROUP BY order_id, line_num
),
dl AS (SELECT DISTINCT * FROM delivery_line WHERE base_doc_id IS NOT NULL AND base_line IS NOT NULL),
delivered AS (
  SELECT base_doc_id AS order_id, base_line AS line_num, SUM(quantity) AS delivered_qty,
         COUNT(DISTINCT delivery_id) AS deliveries
  FROM dl GROUP BY 1, 2
),
pairs AS (SELECT DISTINCT base_doc_id AS order_id, base_line AS line_num, delivery_id, line_num AS dline FROM dl),
invoiced AS (
  SELECT p.order_id, p.line_num, SUM(il.quantity) AS invoiced_qty
  FROM pairs p JOIN (SELECT DISTINCT * FROM invoice_line) il
    ON il.base_doc_id = p.delivery_id AND il.base_line = p.dline
  GROUP BY 1, 2
)
SELECT s.order_id, s.line_num, s.item_code, s.ordered_qty,
       CAST(coalesce(d.delivered_qty, 0) AS DECIMAL(38,6)) AS delivered_qty,
       CAST(coalesce(i.invoiced_qty, 0) AS DECIMAL(38,6)) AS invoiced_qty,
       coalesce(d.deliveries, 0)::BIGINT AS deliveries
FROM sol s
LEFT JOIN delivered d ON d.order_id = s.order_id AND d.line_num = s.line_num
LEFT JOIN invoiced i ON i.order_id = s.order_id AND i.line_num = s.line_num
