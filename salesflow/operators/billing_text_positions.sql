-- Each text is placed by comparing it with all item lines of its invoice.
WITH items AS (
  SELECT invoice_id, line_num,
         ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY
           CASE WHEN item_code = '' THEN 2 WHEN item_code IN ('PAL', 'PALPROD') THEN 3 WHEN item_code LIKE 'EMB%' THEN 4 ELSE 0 END,
           line_num) AS printed
  FROM invoice_line WHERE item_code <> 'R-O'
), texts AS (
  SELECT i.invoice_id, i.invoice_number, (u.k - 1)::INT AS line_pos, i.text_lines[u.k] AS description
  FROM invoice i, LATERAL (SELECT unnest(generate_series(1, len(i.text_lines))) AS k) u
  WHERE i.customer_code IN (SELECT customer_code FROM business_partner)
), placed AS (
  SELECT t.*, p.after_line_num,
         COALESCE(CASE WHEN p.after_line_num IS NULL THEN (SELECT COUNT(*) FROM items a WHERE a.invoice_id = t.invoice_id)
           ELSE (SELECT arg_max(a.printed, (a.line_num, a.printed)) FROM items a
                 WHERE a.invoice_id = t.invoice_id AND a.line_num <= p.after_line_num) END, 0) AS behind
  FROM texts t LEFT JOIN (SELECT DISTINCT * FROM invoice_text_place) p ON p.invoice_id = t.invoice_id AND p.line_pos = t.line_pos
)
SELECT invoice_id, invoice_number, line_pos, description, after_line_num,
       (behind + ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY behind, line_pos))::INT AS print_pos
FROM placed
