-- Every order line with the delivery lines of the same order and item.
SELECT r.order_id, r.line_num, r.item_code, dl.delivery_id, d.delivery_number,
       CAST(coalesce(dl.quantity, 0) AS DECIMAL(19,6)) AS delivered_qty
FROM sales_order_line r
LEFT JOIN delivery_line dl ON dl.base_doc_id = r.order_id AND dl.item_code = r.item_code
LEFT JOIN delivery d ON d.delivery_id = dl.delivery_id
