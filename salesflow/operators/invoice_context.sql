-- Invoice header of known customers with contact, terms, shipping and route names.
WITH contacts AS (SELECT c.contact_id, c.contact_name FROM (SELECT unnest(contacts) AS c FROM business_partner) t)
SELECT inv.invoice_id, inv.invoice_number, inv.customer_code, bp.language_code, bp.phone1, bp.phone2,
       bp.chain, inv.contact_id, ct.contact_name, inv.terms_id, tm.name AS terms_name,
       inv.shipping_id, sh.name AS shipping_name, inv.route_code, rt.name AS route_name
FROM business_partner bp
JOIN invoice inv ON bp.customer_code = inv.customer_code
LEFT JOIN contacts ct ON ct.contact_id = inv.contact_id
LEFT JOIN code_list tm ON tm.list_name = 'payment_terms' AND tm.code = CAST(inv.terms_id AS VARCHAR)
LEFT JOIN code_list sh ON sh.list_name = 'shipping_type' AND sh.code = CAST(inv.shipping_id AS VARCHAR)
LEFT JOIN code_list rt ON rt.list_name = 'route' AND rt.code = inv.route_code
