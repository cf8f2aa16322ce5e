-- After every invoice line has streamed in: one row per distinct invoice line row.
SELECT DISTINCT invoice_id, line_num, base_doc_id, base_line, item_code, description, quantity,
       price, line_total, warehouse_code
FROM invoice_line
