-- Invoice lines reached from each order line through the delivery it targets.
SELECT r.order_id, r.line_num, il.invoice_id, i.invoice_number, i.customer_code, i.customer_name,
       il.base_doc_id AS invoice_base_doc_id, il.quantity AS invoiced_qty, il.price
FROM sales_order_line r
LEFT JOIN invoice_line il ON il.base_doc_id = r.target_doc_id AND il.item_code = r.item_code
                         AND il.warehouse_code = r.warehouse_code
LEFT JOIN invoice i ON i.invoice_id = il.invoice_id
