-- One row per free-text line of an invoice, with its 0-based position.
SELECT invoice_id, CAST(generate_subscripts(text_lines, 1) - 1 AS INTEGER) AS line_pos,
       unnest(text_lines) AS line_text
FROM invoice
