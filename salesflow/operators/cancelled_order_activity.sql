-- Cancelled orders that were delivered anyway, with delivered and invoiced quantities.
WITH dl AS (SELECT DISTINCT * FROM delivery_line WHERE base_doc_id IS NOT NULL),
delivered AS (SELECT base_doc_id AS order_id, SUM(quantity) AS delivered_qty FROM dl GROUP BY 1),
pairs AS (SELECT DISTINCT base_doc_id AS order_id, delivery_id, line_num FROM dl),
invoiced AS (
  SELECT p.order_id, SUM(il.quantity) AS invoiced_qty
  FROM pairs p JOIN (SELECT DISTINCT * FROM invoice_line) il
    ON il.base_doc_id = p.delivery_id AND il.base_line = p.line_num
  GROUP BY 1
)
SELECT o.order_id, o.order_number, o.customer_code, d.delivered_qty,
       CAST(coalesce(i.invoiced_qty, 0) AS DECIMAL(38,6)) AS invoiced_qty
FROM sales_order o
JOIN delivered d ON d.order_id = o.order_id
LEFT JOIN invoiced i ON i.order_id = o.order_id
WHERE o.canceled = 'Y'
