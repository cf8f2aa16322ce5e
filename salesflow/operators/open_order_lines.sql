-- Recent lines of open, uncancelled orders without pallets; report date 2026-07-01, six months.
SELECT r.order_id, o.order_number, r.line_num, r.item_code, r.description, r.ship_date, r.quantity,
       r.warehouse_code, r.target_doc_id
FROM sales_order o JOIN sales_order_line r ON o.order_id = r.order_id
WHERE o.canceled <> 'Y' AND o.doc_status = 'O' AND r.item_code <> 'PAL'
  AND r.ship_date > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 MONTH
