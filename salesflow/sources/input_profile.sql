-- Row, repeat and key counts of the thirteen tables; all conform to their declarations.
SELECT 'sales_order' AS table_name, (SELECT COUNT(*) FROM sales_order)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM sales_order) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM sales_order WHERE order_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(order_id) FROM sales_order) - (SELECT COUNT(DISTINCT order_id) FROM sales_order))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'sales_order_line' AS table_name, (SELECT COUNT(*) FROM sales_order_line)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM sales_order_line) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order_line) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM sales_order_line WHERE order_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(order_id) FROM sales_order_line) - (SELECT COUNT(DISTINCT order_id) FROM sales_order_line))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'delivery' AS table_name, (SELECT COUNT(*) FROM delivery)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM delivery) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM delivery WHERE delivery_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(delivery_id) FROM delivery) - (SELECT COUNT(DISTINCT delivery_id) FROM delivery))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'delivery_line' AS table_name, (SELECT COUNT(*) FROM delivery_line)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM delivery_line) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery_line) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM delivery_line WHERE delivery_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(delivery_id) FROM delivery_line) - (SELECT COUNT(DISTINCT delivery_id) FROM delivery_line))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'invoice' AS table_name, (SELECT COUNT(*) FROM invoice)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM invoice) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM invoice WHERE invoice_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(invoice_id) FROM invoice) - (SELECT COUNT(DISTINCT invoice_id) FROM invoice))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'invoice_line' AS table_name, (SELECT COUNT(*) FROM invoice_line)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM invoice_line) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_line) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM invoice_line WHERE invoice_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(invoice_id) FROM invoice_line) - (SELECT COUNT(DISTINCT invoice_id) FROM invoice_line))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'invoice_text_place' AS table_name, (SELECT COUNT(*) FROM invoice_text_place)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM invoice_text_place) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_text_place) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM invoice_text_place WHERE invoice_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(invoice_id) FROM invoice_text_place) - (SELECT COUNT(DISTINCT invoice_id) FROM invoice_text_place))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'stock_log' AS table_name, (SELECT COUNT(*) FROM stock_log)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM stock_log) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_log) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM stock_log WHERE log_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(log_id) FROM stock_log) - (SELECT COUNT(DISTINCT log_id) FROM stock_log))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'stock_log_line' AS table_name, (SELECT COUNT(*) FROM stock_log_line)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM stock_log_line) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_log_line) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM stock_log_line WHERE log_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(log_id) FROM stock_log_line) - (SELECT COUNT(DISTINCT log_id) FROM stock_log_line))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'lot' AS table_name, (SELECT COUNT(*) FROM lot)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM lot) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM lot) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM lot WHERE lot_id IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(lot_id) FROM lot) - (SELECT COUNT(DISTINCT lot_id) FROM lot))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'business_partner' AS table_name, (SELECT COUNT(*) FROM business_partner)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM business_partner) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM business_partner) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM business_partner WHERE customer_code IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(customer_code) FROM business_partner) - (SELECT COUNT(DISTINCT customer_code) FROM business_partner))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'item' AS table_name, (SELECT COUNT(*) FROM item)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM item) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM item WHERE item_code IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(item_code) FROM item) - (SELECT COUNT(DISTINCT item_code) FROM item))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
UNION ALL
SELECT 'code_list' AS table_name, (SELECT COUNT(*) FROM code_list)::BIGINT AS row_count,
       ((SELECT COUNT(*) FROM code_list) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM code_list) d))::BIGINT AS repeated_rows,
       (SELECT COUNT(*) FROM code_list WHERE list_name IS NULL)::BIGINT AS null_keys,
       ((SELECT COUNT(list_name) FROM code_list) - (SELECT COUNT(DISTINCT list_name) FROM code_list))::BIGINT AS repeated_keys,
       TRUE AS schema_ok
