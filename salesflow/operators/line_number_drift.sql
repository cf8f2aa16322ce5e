-- Invoice lines numbered differently from the delivery line they bill.
SELECT il.invoice_id, il.line_num, il.base_doc_id, il.base_line, il.item_code,
       EXISTS (SELECT 1 FROM delivery_line dl WHERE dl.delivery_id = il.base_doc_id AND dl.line_num = il.line_num)
         AS same_number_exists
FROM invoice_line il
WHERE il.base_doc_id IS NOT NULL AND il.base_line IS NOT NULL AND il.line_num <> il.base_line
