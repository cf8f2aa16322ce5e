-- Printable invoice lines with lot movements and the lot listed in the line's warehouse.
WITH lines AS (
  SELECT invoice_id, base_doc_id, item_code, warehouse_code, line_num, 'INV1' AS line_source
  FROM invoice_line WHERE item_code <> 'R-O'
  UNION ALL
  SELECT invoice_id, CAST(0 AS BIGINT), '', '', CAST(NULL AS INTEGER), 'INV10'
  FROM (SELECT invoice_id, unnest(text_lines) AS line_text FROM invoice) t
),
moves AS (
  SELECT l.doc_id, ll.log_id, ll.item_code, -ll.quantity AS issued_qty, ll.lot_id
  FROM stock_log l JOIN stock_log_line ll ON l.log_id = ll.log_id WHERE ll.quantity <> 0
),
lot_wh AS (SELECT lot_id, w.warehouse_code FROM (SELECT lot_id, unnest(warehouses) AS w FROM lot) t)
SELECT ln.invoice_id, ln.line_num, ln.line_source, ln.base_doc_id, ln.item_code, ln.warehouse_code,
       mv.log_id AS move_log_id, mv.issued_qty, mv.lot_id AS move_lot_id, lw.lot_id AS stock_lot_id,
       lt.lot_number, lt.lot_attribute, lt.expiry_date
FROM lines ln
LEFT JOIN moves mv ON mv.doc_id = ln.base_doc_id AND mv.item_code = ln.item_code
LEFT JOIN lot_wh lw ON mv.lot_id = lw.lot_id AND ln.warehouse_code = lw.warehouse_code
LEFT JOIN lot lt ON lw.lot_id = lt.lot_id
