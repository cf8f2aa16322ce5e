-- Stock logs of other document types sharing an invoice line's base document and item.
SELECT il.invoice_id, il.line_num, il.base_doc_id, il.item_code, l.log_id, l.apply_type
FROM invoice_line il
JOIN stock_log l ON l.doc_id = il.base_doc_id AND l.item_code = il.item_code AND l.apply_type <> 15
WHERE il.item_code <> 'R-O'
