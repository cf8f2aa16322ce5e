-- Invoice line numbers held by more than one row, with the number of distinct rows.
SELECT invoice_id, line_num, SUM(n)::BIGINT AS row_count, COUNT(*)::BIGINT AS distinct_rows
FROM (SELECT invoice_id, line_num, base_doc_id, base_line, item_code, description, quantity,
             price, line_total, warehouse_code, COUNT(*) AS n
      FROM invoice_line GROUP BY ALL) t
GROUP BY invoice_id, line_num
HAVING SUM(n) > 1
