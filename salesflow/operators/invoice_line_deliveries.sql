-- Delivery number of each printable invoice line, by base delivery and equal line number.
WITH lines AS (
  SELECT invoice_id, base_doc_id, item_code, line_num, 'INV1' AS line_source
  FROM invoice_line WHERE item_code <> 'R-O'
  UNION ALL
  SELECT invoice_id, CAST(0 AS BIGINT), '', CAST(NULL AS INTEGER), 'INV10'
  FROM (SELECT invoice_id, unnest(text_lines) AS line_text FROM invoice) t
),
deliveries AS (
  SELECT d.delivery_id, dl.line_num, d.delivery_number
  FROM delivery d LEFT JOIN delivery_line dl ON d.delivery_id = dl.delivery_id
)
SELECT ln.invoice_id, ln.line_num, ln.line_source, ln.base_doc_id, ln.item_code, dv.delivery_id, dv.delivery_number
FROM lines ln LEFT JOIN deliveries dv ON dv.delivery_id = ln.base_doc_id AND dv.line_num = ln.line_num
