-- After every stock log has streamed in: issued quantity and count per product and posting day.
SELECT item_code, CAST(log_date AS DATE) AS day, CAST(SUM(doc_qty) AS DECIMAL(38,6)) AS issued_qty,
       COUNT(*)::BIGINT AS transactions
FROM stock_log
WHERE stock_effect = 1 AND apply_type IN (15, 13)
GROUP BY 1, 2
