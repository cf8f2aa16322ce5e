-- Purchase-reference matching keys of orders and invoices.
SELECT 'order' AS doc_kind, order_id AS doc_id, customer_code, customer_ref,
       CASE WHEN rtrim(customer_ref, ' ') <> '' THEN upper(rtrim(customer_ref, ' ')) END AS ref_key
FROM sales_order
UNION ALL
SELECT 'invoice', invoice_id, customer_code, customer_ref,
       CASE WHEN rtrim(customer_ref, ' ') <> '' THEN upper(rtrim(customer_ref, ' ')) END
FROM invoice
