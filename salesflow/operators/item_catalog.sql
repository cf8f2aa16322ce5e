-- Product master with print rank, packaging name and base product.
SELECT i.item_code, i.item_name, i.foreign_name, i.packaging_code, pk.name AS packaging_name,
       i.dozens, i.units, i.barcode,
       CAST(CASE WHEN i.item_code = '' THEN 2 WHEN i.item_code IN ('PAL', 'PALPROD') THEN 3
                 WHEN i.item_code LIKE 'EMB%' THEN 4 ELSE 0 END AS INTEGER) AS product_order,
       bs.base_item_code, bs.base_dozens
FROM item i
LEFT JOIN code_list pk ON pk.list_name = 'packaging' AND pk.code = i.packaging_code
LEFT JOIN (SELECT i.item_code, i.base_item_code, b.dozens AS base_dozens
           FROM item i LEFT JOIN item b ON b.item_code = i.base_item_code
           WHERE i.base_item_code IS NOT NULL) bs ON bs.item_code = i.item_code
