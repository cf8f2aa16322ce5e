-- Non-zero lot movements of every stock log, issues reading positive.
SELECT l.log_id AS header_log_id, l.doc_id, ll.log_id, ll.item_code, -ll.quantity AS issued_qty, ll.lot_id
FROM stock_log l JOIN stock_log_line ll ON l.log_id = ll.log_id
WHERE ll.quantity <> 0
