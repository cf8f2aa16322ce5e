-- Lots shipped for each invoice line through the delivery stock logs of its base document.
SELECT il.invoice_id, il.line_num, l.log_id, l.log_date, ll.quantity AS lot_qty, b.lot_id, b.lot_number
FROM invoice_line il
LEFT JOIN stock_log l ON l.doc_id = il.base_doc_id AND l.item_code = il.item_code
                     AND l.stock_effect = 1 AND l.defined_qty <> 0 AND l.apply_type = 15
LEFT JOIN stock_log_line ll ON ll.log_id = l.log_id
LEFT JOIN lot b ON b.item_code = ll.item_code AND b.lot_seq = ll.lot_seq
