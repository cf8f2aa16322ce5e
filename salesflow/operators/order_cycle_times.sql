-- Days from order to first delivery and first invoice for each delivered order.
WITH od AS (
  SELECT DISTINCT dl.base_doc_id AS order_id, d.delivery_id, d.doc_date
  FROM delivery_line dl JOIN delivery d ON d.delivery_id = dl.delivery_id
  WHERE dl.base_doc_id IS NOT NULL
),
oi AS (
  SELECT od.order_id, MIN(i.invoice_date) AS first_invoice_date
  FROM od
  JOIN (SELECT DISTINCT base_doc_id, invoice_id FROM invoice_line) il ON il.base_doc_id = od.delivery_id
  JOIN invoice i ON i.invoice_id = il.invoice_id
  GROUP BY od.order_id
),
fd AS (SELECT order_id, MIN(doc_date) AS first_delivery_date FROM od GROUP BY order_id)
SELECT o.order_id, o.customer_code, o.doc_date AS order_date, fd.first_delivery_date, oi.first_invoice_date,
       CAST(date_diff('day', CAST(o.doc_date AS DATE), CAST(fd.first_delivery_date AS DATE)) AS INTEGER) AS days_to_delivery,
       CAST(date_diff('day', CAST(o.doc_date AS DATE), CAST(oi.first_invoice_date AS DATE)) AS INTEGER) AS days_to_invoice
FROM sales_order o JOIN fd ON fd.order_id = o.order_id LEFT JOIN oi ON oi.order_id = o.order_id
