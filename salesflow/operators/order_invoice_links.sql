-- Delivery links first; references only between documents that have none.
WITH by_delivery AS (
  SELECT DISTINCT o.order_id, i.invoice_id
  FROM sales_order o JOIN delivery_line d ON d.base_doc_id = o.order_id
  JOIN invoice_line l ON l.base_doc_id = d.delivery_id JOIN invoice i ON i.invoice_id = l.invoice_id
), by_reference AS (
  SELECT DISTINCT o.order_id, i.invoice_id
  FROM sales_order o JOIN invoice i ON o.customer_code = i.customer_code
   AND upper(rtrim(o.customer_ref, ' ')) = upper(rtrim(i.customer_ref, ' ')) AND rtrim(i.customer_ref, ' ') <> ''
  WHERE o.canceled <> 'Y' AND o.order_id NOT IN (SELECT order_id FROM by_delivery)
    AND i.invoice_id NOT IN (SELECT invoice_id FROM by_delivery)
)
SELECT order_id, invoice_id, 'delivery' AS link_kind, FALSE AS ambiguous FROM by_delivery
UNION ALL
SELECT order_id, invoice_id, 'reference',
       COUNT(*) OVER (PARTITION BY order_id) > 1 OR COUNT(*) OVER (PARTITION BY invoice_id) > 1
FROM by_reference
