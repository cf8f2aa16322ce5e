-- One row per contact listed on a customer.
SELECT customer_code, c.contact_id, c.contact_name
FROM (SELECT customer_code, unnest(contacts) AS c FROM business_partner) t
