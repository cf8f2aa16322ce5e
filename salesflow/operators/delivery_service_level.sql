-- For each due line, all it got and what it got by the end of its ship date's day.
WITH got AS (
  SELECT d.base_doc_id, d.base_line, h.doc_date, d.quantity
  FROM (SELECT DISTINCT * FROM delivery_line) d JOIN delivery h ON h.delivery_id = d.delivery_id WHERE h.canceled <> 'Y'
), due AS (
  SELECT o.customer_code, date_trunc('month', l.ship_date)::DATE AS month, l.quantity,
         COALESCE((SELECT SUM(g.quantity) FROM got g WHERE g.base_doc_id = l.order_id AND g.base_line = l.line_num), 0) AS delivered,
         COALESCE((SELECT SUM(g.quantity) FROM got g WHERE g.base_doc_id = l.order_id AND g.base_line = l.line_num
                   AND g.doc_date < date_trunc('day', l.ship_date) + INTERVAL 1 DAY), 0) AS on_time
  FROM sales_order_line l JOIN sales_order o ON o.order_id = l.order_id
  WHERE o.canceled <> 'Y' AND l.item_code <> 'PAL' AND l.ship_date < TIMESTAMP '2026-07-01'
)
SELECT customer_code, month, COUNT(*) AS due_lines, COUNT(*) FILTER (WHERE delivered >= quantity) AS full_lines,
       COUNT(*) FILTER (WHERE on_time >= quantity) AS on_time_full_lines,
       COUNT(*) FILTER (WHERE on_time >= quantity) / COUNT(*) AS service_level
FROM due GROUP BY customer_code, month
