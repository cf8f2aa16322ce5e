-- Rows and distinct values of each reference that points to no row.
WITH contacts AS (SELECT c.contact_id FROM (SELECT unnest(contacts) AS c FROM business_partner) t),
checks AS (
  SELECT 'invoice_customer' AS check_name, customer_code::VARCHAR AS v FROM invoice
   WHERE customer_code IS NOT NULL AND customer_code NOT IN (SELECT customer_code FROM business_partner WHERE customer_code IS NOT NULL)
  UNION ALL
  SELECT 'invoice_contact', contact_id::VARCHAR FROM invoice
   WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
  UNION ALL
  SELECT 'invoice_route', route_code FROM invoice
   WHERE route_code IS NOT NULL AND route_code NOT IN (SELECT code FROM code_list WHERE list_name = 'route' AND code IS NOT NULL)
  UNION ALL
  SELECT 'item_packaging', packaging_code FROM item
   WHERE packaging_code IS NOT NULL AND packaging_code NOT IN (SELECT code FROM code_list WHERE list_name = 'packaging' AND code IS NOT NULL)
  UNION ALL
  SELECT 'item_base', base_item_code FROM item
   WHERE base_item_code IS NOT NULL AND base_item_code NOT IN (SELECT item_code FROM item WHERE item_code IS NOT NULL)
  UNION ALL
  SELECT 'order_line_item', item_code FROM sales_order_line
   WHERE item_code IS NOT NULL AND item_code NOT IN (SELECT item_code FROM item WHERE item_code IS NOT NULL)
  UNION ALL
  SELECT 'lot_line_lot', lot_id::VARCHAR FROM stock_log_line
   WHERE lot_id IS NOT NULL AND lot_id NOT IN (SELECT lot_id FROM lot WHERE lot_id IS NOT NULL)
  UNION ALL
  SELECT 'invoice_line_delivery', base_doc_id::VARCHAR FROM invoice_line
   WHERE base_doc_id IS NOT NULL AND base_doc_id NOT IN (SELECT delivery_id FROM delivery WHERE delivery_id IS NOT NULL)
),
names AS (SELECT unnest(['invoice_customer', 'invoice_contact', 'invoice_route', 'item_packaging',
                         'item_base', 'order_line_item', 'lot_line_lot', 'invoice_line_delivery']) AS check_name)
SELECT n.check_name, COUNT(c.v)::BIGINT AS rows, COUNT(DISTINCT c.v)::BIGINT AS distinct_values
FROM names n LEFT JOIN checks c ON c.check_name = n.check_name
GROUP BY n.check_name
