-- Invoice headers, every scalar column as stored.
SELECT invoice_id, invoice_number, invoice_date, customer_code, customer_name,
       parent_customer_code, contact_id, terms_id, pay_to_code, bill_address, ship_address,
       shipping_id, customer_ref, tax_total, invoice_total, route_code
FROM invoice
