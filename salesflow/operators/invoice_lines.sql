-- Printable invoice lines: item lines without round-off, then the free-text lines.
SELECT invoice_id, base_doc_id, item_code, quantity, price, warehouse_code, description,
       line_total, line_num, 'INV1' AS line_source
FROM invoice_line WHERE item_code <> 'R-O'
UNION ALL
SELECT invoice_id, CAST(0 AS BIGINT), '', CAST(NULL AS DECIMAL(19,6)), CAST(NULL AS DECIMAL(19,6)),
       '', line_text, CAST(NULL AS DECIMAL(19,6)), CAST(NULL AS INTEGER), 'INV10'
FROM (SELECT invoice_id, unnest(text_lines) AS line_text FROM invoice) t
