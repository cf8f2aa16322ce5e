-- Recent lines of closed, uncancelled orders with a reference and no base document;
-- report date 2026-07-01, six months.
SELECT r.order_id, o.order_number, r.line_num, r.item_code, r.description, r.ship_date, r.quantity,
       r.warehouse_code, r.target_doc_id, o.customer_ref
FROM sales_order o JOIN sales_order_line r ON o.order_id = r.order_id
WHERE o.canceled <> 'Y' AND o.doc_status <> 'O' AND o.customer_ref IS NOT NULL
  AND r.item_code <> 'PAL' AND r.base_doc_id IS NULL
  AND r.ship_date > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 MONTH
