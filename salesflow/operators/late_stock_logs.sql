-- Stock logs entered more than two whole days after their posting date.
SELECT log_id, doc_id, apply_type, item_code, log_date, created_at,
       CAST(floor((epoch_us(created_at) - epoch_us(log_date)) / 86400000000) AS INTEGER) AS lag_days
FROM stock_log
WHERE floor((epoch_us(created_at) - epoch_us(log_date)) / 86400000000) > 2
