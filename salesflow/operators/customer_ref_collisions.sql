-- Purchase references used by two or more customers.
WITH k AS (
  SELECT 'order' AS kind, customer_code, CASE WHEN rtrim(customer_ref, ' ') <> '' THEN upper(rtrim(customer_ref, ' ')) END AS ref_key FROM sales_order
  UNION ALL
  SELECT 'invoice', customer_code, CASE WHEN rtrim(customer_ref, ' ') <> '' THEN upper(rtrim(customer_ref, ' ')) END FROM invoice
)
SELECT ref_key, COUNT(DISTINCT customer_code)::BIGINT AS customers,
       COUNT(*) FILTER (WHERE kind = 'order')::BIGINT AS orders,
       COUNT(*) FILTER (WHERE kind = 'invoice')::BIGINT AS invoices
FROM k WHERE ref_key IS NOT NULL
GROUP BY ref_key HAVING COUNT(DISTINCT customer_code) >= 2
