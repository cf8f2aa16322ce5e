-- Delivery lines billed for another quantity than delivered, repeated rows counted once.
WITH d AS (
  SELECT delivery_id, line_num, MIN(item_code) AS item_code, SUM(quantity) AS delivered_qty
  FROM (SELECT DISTINCT * FROM delivery_line) t GROUP BY delivery_id, line_num
),
b AS (
  SELECT base_doc_id, base_line, SUM(quantity) AS invoiced_qty, COUNT(DISTINCT invoice_id) AS invoices
  FROM (SELECT DISTINCT * FROM invoice_line) t
  WHERE base_doc_id IS NOT NULL AND base_line IS NOT NULL GROUP BY base_doc_id, base_line
)
SELECT d.delivery_id, d.line_num, d.item_code, d.delivered_qty, b.invoiced_qty, b.invoices::BIGINT AS invoices
FROM d JOIN b ON b.base_doc_id = d.delivery_id AND b.base_line = d.line_num
WHERE b.invoiced_qty IS DISTINCT FROM d.delivered_qty
