-- The four lookups of the code list; integer codes for terms and shipping types.
SELECT list_name, code, name,
       CASE WHEN list_name IN ('payment_terms', 'shipping_type') AND regexp_full_match(code, '[+-]?[0-9]+')
            THEN TRY_CAST(code AS INTEGER) END AS int_code
FROM code_list
WHERE list_name IN ('payment_terms', 'shipping_type', 'packaging', 'route')
