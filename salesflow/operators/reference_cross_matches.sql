-- Order and invoice pairs sharing a purchase reference across different customers.
WITH o AS (SELECT order_id, customer_code, CASE WHEN rtrim(customer_ref, ' ') <> '' THEN upper(rtrim(customer_ref, ' ')) END AS k FROM sales_order),
     i AS (SELECT invoice_id, customer_code, CASE WHEN rtrim(customer_ref, ' ') <> '' THEN upper(rtrim(customer_ref, ' ')) END AS k FROM invoice)
SELECT o.order_id, i.invoice_id, o.k AS ref_key, o.customer_code AS order_customer, i.customer_code AS invoice_customer
FROM o JOIN i ON o.k = i.k AND o.customer_code <> i.customer_code
