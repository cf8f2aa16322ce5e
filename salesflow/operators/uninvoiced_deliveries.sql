-- Delivery lines of live deliveries that no invoice line bills, aged at 2026-07-01.
SELECT dl.delivery_id, dl.line_num, dl.item_code, dl.quantity, d.customer_code, d.doc_date,
       CAST(date_diff('day', CAST(d.doc_date AS DATE), DATE '2026-07-01') AS INTEGER) AS days_open
FROM (SELECT DISTINCT * FROM delivery_line) dl
JOIN delivery d ON d.delivery_id = dl.delivery_id AND d.canceled <> 'Y'
WHERE NOT EXISTS (SELECT 1 FROM invoice_line il WHERE il.base_doc_id = dl.delivery_id AND il.base_line = dl.line_num)
