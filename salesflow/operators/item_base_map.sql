-- Product to base product with the base product's dozens.
SELECT i.item_code, i.base_item_code, b.dozens AS base_dozens
FROM item i LEFT JOIN item b ON b.item_code = i.base_item_code
WHERE i.base_item_code IS NOT NULL
