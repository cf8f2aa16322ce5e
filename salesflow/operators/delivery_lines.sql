-- Delivery headers with the line numbers they carry.
SELECT d.delivery_id, dl.line_num, d.delivery_number
FROM delivery d LEFT JOIN delivery_line dl ON d.delivery_id = dl.delivery_id
