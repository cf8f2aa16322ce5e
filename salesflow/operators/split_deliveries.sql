-- Orders shipped in two or more deliveries.
SELECT x.order_id, COUNT(DISTINCT x.delivery_id)::BIGINT AS deliveries,
       MIN(d.doc_date) AS first_delivery_date, MAX(d.doc_date) AS last_delivery_date
FROM (SELECT DISTINCT base_doc_id AS order_id, delivery_id FROM delivery_line WHERE base_doc_id IS NOT NULL) x
LEFT JOIN delivery d ON d.delivery_id = x.delivery_id
GROUP BY x.order_id
HAVING COUNT(DISTINCT x.delivery_id) >= 2
