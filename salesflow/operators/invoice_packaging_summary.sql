-- Per invoice and packaging type: lines, quantity and units.
SELECT l.invoice_id, it.packaging_code, COUNT(*)::BIGINT AS lines, SUM(l.quantity) AS quantity,
       CAST(coalesce(SUM(CAST(l.quantity * coalesce(it.units, 0) AS DECIMAL(38,6))), 0) AS DECIMAL(38,6)) AS units
FROM (SELECT DISTINCT * FROM invoice_line) l
LEFT JOIN item it ON it.item_code = l.item_code
GROUP BY 1, 2
