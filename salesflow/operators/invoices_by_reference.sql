-- Closed order lines matched to invoices by purchase reference, then to their lines;
-- report date 2026-07-01, six months.
SELECT r.order_id, r.line_num, i.invoice_id, i.invoice_number, i.customer_code, i.customer_name,
       il.line_num AS invoice_line_num, il.base_doc_id AS invoice_base_doc_id,
       il.quantity AS invoiced_qty, il.price
FROM sales_order o
JOIN sales_order_line r ON o.order_id = r.order_id
JOIN invoice i ON upper(rtrim(i.customer_ref, ' ')) = upper(rtrim(o.customer_ref, ' '))
              AND rtrim(i.customer_ref, ' ') <> ''
LEFT JOIN invoice_line il ON il.invoice_id = i.invoice_id AND il.item_code = r.item_code
                         AND il.warehouse_code = r.warehouse_code
WHERE o.canceled <> 'Y' AND o.doc_status <> 'O' AND o.customer_ref IS NOT NULL
  AND r.item_code <> 'PAL' AND r.base_doc_id IS NULL
  AND r.ship_date > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 MONTH
